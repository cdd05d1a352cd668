"""Spark session setup for the CLI, and helpers for sessions with isolated configuration."""

import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    # A rebuild plans dozens of queries concurrently: cache their generated code, and disable the
    # call-site tracing that doubles the cost of building each plan.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, `spark-submit` determines it.

    These settings do not affect results, so the library also works with any caller-provided session.
    """
    builder = SparkSession.builder.appName("stonetrade").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create an isolated session with the config of `spark`, overridden by `settings`, and none of its temp views."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **(settings or {})}.items():
        if inherited_conf.get(key) != value:
            try:
                session.conf.set(key, value)
            except AnalysisException:
                # `getOrCreate` on a running session leaves static configs in it that have no effect and cannot be set.
                if key in (settings or {}) or session.conf.isModifiable(key):
                    raise
    return session


def bind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Bind a batch or streaming DataFrame to `session` so that it runs with that session's config."""
    view_name = f"handed_over_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)
