"""Lake maintenance: apply new batches, withdraw bad batches and manage versions.

Each query builds its own lake from the data directory's bronze tables, runs the job on it and
reports the result. Rerunning with the same `output_dir` resumes the job and returns the same rows.
To maintain an existing lake, use `jobs/update.py`, `jobs/versions.py` and `Lake.expire`.
"""

from collections.abc import Collection
from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stonetrade.distributed.concurrency import run_concurrently
from stonetrade.functions.shaping import union_all
from stonetrade.jobs import adhoc, refresh, update, versions
from stonetrade.operators import quality
from stonetrade.plans.layers import PublishedLayers, is_before_latest_batch, output_root
from stonetrade.schemas import BRONZE_TABLES
from stonetrade.session import bind_to_session
from stonetrade.sources.base import read_bronze_tables, read_table
from stonetrade.storage.bronze import BronzeStore
from stonetrade.storage.lake import Lake
from stonetrade.storage.partitioned import create_write_session

# Tables behind the dashboard's headline metrics: table name -> (`PublishedLayers` attribute, metric, key columns).
HEADLINE_FIGURES = {
    "gold_annual_totals": ("totals", "total_fob_brl", ["year"]),
    "gold_destination_ranking": (
        "ranking",
        "fob_usd",
        ["year", "country_name", "continent"],
    ),
    "vulnerability_index": ("index", "index_value", ["year"]),
    "opportunity_radar": ("radar", "exports_bn", ["market", "country_name"]),
    "price_yoy": ("yoy", "yoy_pct", ["year_month", "product"]),
    "upgrading_ratio": ("upgrading", "processed_price", ["year_month"]),
}
_FIGURE_KEYS = ("key_1", "key_2", "key_3")


class _LakeSimulator:
    """Builds a lake from a data directory's bronze tables, one version at a time."""

    def __init__(self, spark: SparkSession, data_dir: str, output_dir: str | None):
        self.root = output_root(spark, output_dir)
        self.bronze, self.lake = BronzeStore(spark, f"{self.root}/bronze"), Lake.under(
            spark, self.root
        )
        self.given = read_bronze_tables(create_write_session(spark), data_dir)
        self.markets = read_table(spark, data_dir, "target_markets")

    def load(
        self, sources: Collection[str], holding_back: Collection[str] = ()
    ) -> None:
        """Append the batches of `sources` to bronze, excluding the latest batch of each source in `holding_back`."""

        def load_source(source: str, df: DataFrame) -> None:
            self.bronze.append(
                source,
                df.where(is_before_latest_batch(df)) if source in holding_back else df,
            )
            self.bronze.declare(source)

        tasks = (
            partial(load_source, source, df)
            for source, df in self.given.items()
            if source in sources
        )
        run_concurrently(self.lake.spark, tasks)

    def publish(
        self, version: int, sources: Collection[str], holding_back: Collection[str] = ()
    ) -> None:
        """Load `sources` and publish `version`, even with no new rows. Skip if the lake has reached that version."""
        if max(self.lake.versions(), default=0) < version:
            self.load(sources, holding_back)
            if (
                release := update.update_lake(self.bronze, self.lake, self.markets)
            ).version < version:
                self.lake.publish(release.inputs)


def update_published_lake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply each source's latest batch and compare prior headline metrics with current SQL and dashboard values."""
    simulator = _LakeSimulator(spark, data_dir, output_dir)
    lake = simulator.lake
    simulator.publish(1, BRONZE_TABLES, holding_back=BRONZE_TABLES)
    simulator.load(BRONZE_TABLES)
    update.update_lake(simulator.bronze, lake, simulator.markets)

    queries = (
        f"SELECT {', '.join(_key_and_metric_exprs(name, 'sql_figure'))} FROM {name}"
        for name in HEADLINE_FIGURES
    )
    layers = PublishedLayers(spark, data_dir, simulator.root)
    before_dfs = []
    current_dfs = [
        bind_to_session(adhoc.query_gold(lake.gold, " UNION ALL ".join(queries)), spark)
    ]
    for name, (layer_attr, _, _) in HEADLINE_FIGURES.items():
        before_dfs.append(
            lake.find(name, version=1).selectExpr(
                *_key_and_metric_exprs(name, "figure_before")
            )
        )
        current_dfs.append(
            getattr(layers, layer_attr).selectExpr(
                *_key_and_metric_exprs(name, "dashboard_figure")
            )
        )
    metrics_df = union_all(
        [*before_dfs, union_all(current_dfs).withColumn("is_current", F.lit(True))]
    )
    agg_exprs = (
        F.max(name).alias(name)
        for name in ("figure_before", "sql_figure", "dashboard_figure", "is_current")
    )
    return (
        metrics_df.groupBy("table_name", *_FIGURE_KEYS)
        .agg(*agg_exprs)
        .where("is_current")
        .drop("is_current")
    )


def withdraw_bronze_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Withdraw duplicate export batches and the latest FX batch, and return the resulting annual metrics."""
    simulator = _LakeSimulator(spark, data_dir, output_dir)
    bronze, lake = simulator.bronze, simulator.lake
    simulator.publish(1, BRONZE_TABLES)
    duplicates = (
        quality.batch_quality(simulator.given["trade"])
        .where(F.col("copy_of").isNotNull())
        .collect()
    )
    batch_ids = {
        "trade": [row["batch_id"] for row in duplicates],
        "fx": bronze.batch_ids("fx")[-1:],
    }
    update.withdraw_batches(bronze, lake, batch_ids, simulator.markets)

    before_df = lake.find("gold_annual_totals", version=1).selectExpr(
        "year", "total_fob_usd AS fob_usd_before"
    )
    after_df = lake.gold.read("gold_annual_totals").selectExpr(
        "year AS year_after", "total_fob_usd", "total_fob_brl"
    )
    totals_df = before_df.join(
        after_df, F.col("year").eqNullSafe(F.col("year_after")), "left"
    ).drop("year_after")
    return totals_df.join(
        lake.gold.read("vulnerability_index").select(
            "year", "index_value", "risk_level"
        ),
        "year",
        "left",
    )


def expire_table_versions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_versions: int = 2,
) -> DataFrame:
    """Publish the latest export and bulletin batches as separate versions, expire old versions and audit the rest."""
    simulator = _LakeSimulator(spark, data_dir, output_dir)
    simulator.publish(1, BRONZE_TABLES, holding_back=["trade", "bulletins"])
    simulator.publish(2, ["trade"])
    simulator.publish(3, ["bulletins"])
    simulator.lake.expire(keep_versions)
    return union_all(
        [
            refresh.audit_version(simulator.lake, version)
            for version in simulator.lake.versions()
        ]
    )


def lake_version_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the rows inserted, deleted and updated in each published table by the latest batches."""
    return versions.change_summary(
        _build_two_version_lake(spark, data_dir, output_dir), since=1, version=2
    )


def export_fact_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the fact rows inserted or updated by the latest batches, with their before and after values."""
    lake = _build_two_version_lake(spark, data_dir, output_dir)
    return versions.table_changes(lake, "gold_export_fact", since=1, version=2)


def restore_lake_version(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Roll back the update that applied the latest batches, and audit every table before and after the rollback."""
    lake = _build_two_version_lake(spark, data_dir, output_dir)
    restored_df = refresh.audit_version(lake, versions.restore_version(lake, 1).version)
    pre_restore_df = refresh.audit_version(lake, 2)
    before_df = pre_restore_df.selectExpr(
        "table_name", "row_count AS row_count_before", "fob_usd AS fob_usd_before"
    )
    agg_exprs = (
        F.max(name).alias(name)
        for name in ("row_count_before", "fob_usd_before", "row_count", "fob_usd")
    )
    return union_all([before_df, restored_df]).groupBy("table_name").agg(*agg_exprs)


def _build_two_version_lake(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Lake:
    """Build a lake where version 1 excludes each source's latest batch and version 2 includes it."""
    simulator = _LakeSimulator(spark, data_dir, output_dir)
    simulator.publish(1, BRONZE_TABLES, holding_back=BRONZE_TABLES)
    simulator.publish(2, BRONZE_TABLES)
    return simulator.lake


def _key_and_metric_exprs(table: str, metric_alias: str) -> list[str]:
    """Return SQL expressions for a table's name, its key columns cast to string, and its headline metric."""
    _, metric_col, key_cols = HEADLINE_FIGURES[table]
    key_exprs = (
        f"string({key}) AS {alias}"
        for key, alias in zip_longest(key_cols, _FIGURE_KEYS, fillvalue="NULL")
    )
    return [f"'{table}' AS table_name", *key_exprs, f"{metric_col} AS {metric_alias}"]
