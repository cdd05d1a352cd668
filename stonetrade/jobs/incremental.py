"""Incrementally refresh the export fact table from new batches.

A new batch shifts each tariff code's mean and standard deviation, which can change which existing
records are outliers and their repaired values. To stay exact without rescanning those records, each
code has a *safe range* of prices well inside its outlier bounds:

- Records in the safe range are *settled* and stored only as aggregates in their fact rows.
- The few outside it are stored individually and checked for outliers at read time.

Exchange rates are also applied at read time. A refresh therefore rewrites only the month partitions
with new records, plus two small tables. A code's existing records are reprocessed only if its
outlier bounds move into its safe range.
"""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stonetrade.distributed.joins import join_lookup
from stonetrade.errors import ChangedInputError, MissingDataError
from stonetrade.functions.months import MONTH_PARTITION, with_month_partition
from stonetrade.functions.shaping import union_all
from stonetrade.jobs.refresh import require_sources
from stonetrade.operators.cleaning import repaired_value, valid_exports
from stonetrade.operators.currency import monthly_fx, with_local_currency_value
from stonetrade.operators.facts import FACT_KEYS
from stonetrade.operators.moments import (
    is_in_safe_range,
    is_safe_range_invalidated,
    pooled_moments,
    price_moments,
    safe_range,
)
from stonetrade.storage.bronze import BronzeStore
from stonetrade.storage.tables import TableStore

log = logging.getLogger(__name__)

FACT_TABLE = "incremental_export_fact"
CODES_TABLE = "incremental_price_stats"
RATES_TABLE = "incremental_monthly_fx"

# Stored row kinds: a complete fact row, a partial aggregate of its settled records, or a single unsettled record.
_WHOLE, _PART, _RECORD = range(3)
_STORED_COLUMNS = (
    *FACT_KEYS,
    "fob_usd",
    "weight_kg",
    "refresh_no",
    "kind",
    MONTH_PARTITION,
)


def refresh_fact(
    store: TableStore,
    bronze: DataFrame,
    quotes: DataFrame,
    export_batches: Sequence[str] | None = None,
    fx_batches: Sequence[str] | None = None,
) -> DataFrame:
    """Apply pending export and exchange-rate batches, and return the result of `read_fact`.

    Pass all bronze rows, old and new, and their batch ids if known without a scan. Applied batch ids
    are committed with the fact table, so retrying an interrupted run is idempotent.
    """
    commit = store.commit(FACT_TABLE)
    batches = {
        "export_batches": _batch_ids(bronze, export_batches),
        "fx_batches": _batch_ids(quotes, fx_batches),
    }
    applied = {kind: commit.notes[kind] if commit else [] for kind in batches}
    if missing := [
        batch
        for kind in batches
        for batch in sorted(set(applied[kind]) - set(batches[kind]))
    ]:
        raise MissingDataError(
            f"the stored fact holds batches that bronze lacks: {', '.join(missing)}"
        )
    if commit and applied == batches:
        log.info("%s is up to date", FACT_TABLE)
        return read_fact(store)

    is_pending = F.col("batch_id").isin(
        set(batches["export_batches"]) - set(applied["export_batches"])
    )
    records = valid_exports(bronze.where(is_pending))
    state_store = _get_state_store(store)
    price_stats = state_store.publish(
        CODES_TABLE,
        _update_code_stats(
            records, _read_state(store, CODES_TABLE) if commit else None
        ),
    )
    state_store.publish(RATES_TABLE, monthly_fx(quotes))
    reopened_codes = price_stats.where("is_reopened").select("tariff_code")
    if commit and not reopened_codes.isEmpty():
        log.info("prices have moved far enough that some tariff codes are read again")
        old_records = valid_exports(bronze.where(~is_pending))
        records = records.unionByName(
            join_lookup(old_records, reopened_codes, ["tariff_code"], "inner")
        )

    metadata = {
        **batches,
        "refresh_no": commit.notes["refresh_no"] + 1 if commit else 1,
        "after_rebuild": _get_rebuild_version(store),
        # Pin the state versions, since an interrupted run may leave state newer than the fact table.
        "state_versions": {
            name: state_store.commit(name).version
            for name in (CODES_TABLE, RATES_TABLE)
        },
    }
    tagged = records.withColumns(
        {"refresh_no": F.lit(metadata["refresh_no"]), "kind": F.lit(_RECORD)}
    )
    store.merge(
        FACT_TABLE,
        with_month_partition(tagged),
        partial(_merge_records, price_stats),
        MONTH_PARTITION,
        metadata,
    )
    return read_fact(store)


def refresh_lake_fact(store: TableStore, bronze: BronzeStore) -> DataFrame:
    """Run `refresh_fact` on a bronze layer, taking batch ids from its directory layout."""
    if bronze.streamed.names():
        raise ChangedInputError(
            "streamed bronze rows can be replaced, so this lake needs the update command"
        )
    drop_fact_if_withdrawn(store, bronze)
    sources = bronze.scan_sources()
    require_sources(sources)
    return refresh_fact(
        store,
        sources["trade"],
        sources["fx"],
        bronze.current_ids("trade"),
        bronze.current_ids("fx"),
    )


def drop_fact_if_withdrawn(store: TableStore, bronze: BronzeStore) -> None:
    """Drop the fact table if it has a withdrawn batch. It cannot roll one back, so the next refresh rebuilds it."""
    commit = store.commit(FACT_TABLE)
    sources = {"export_batches": "trade", "fx_batches": "fx"}
    if commit and any(
        {*commit.notes[kind]} & {*bronze.withdrawn_ids(source)}
        for kind, source in sources.items()
    ):
        store.retire(FACT_TABLE)


def read_fact(store: TableStore) -> DataFrame:
    """Return the fact table, equivalent to a full rebuild. `is_new` flags rows inserted by the last refresh.

    Only the few fact rows that have unsettled records are shuffled.
    """
    stored = store.read(FACT_TABLE)
    kind = F.col("kind")
    price_stats = _read_state(store, CODES_TABLE).select(
        "tariff_code", "mean_price", "std_price"
    )
    repaired_fob = F.when(
        kind == _RECORD, repaired_value(F.col("mean_price"), F.col("std_price"))
    ).otherwise(F.col("fob_usd"))
    grouped = join_lookup(
        stored.where(kind != _WHOLE), price_stats, ["tariff_code"]
    ).groupBy(*FACT_KEYS)
    reaggregated = grouped.agg(
        F.sum(repaired_fob).alias("fob_usd"),
        F.sum("weight_kg").alias("weight_kg"),
        F.min("refresh_no").alias("refresh_no"),
    )
    fact = with_local_currency_value(
        stored.where(kind == _WHOLE).select(*reaggregated.columns).union(reaggregated),
        read_rates(store),
    )
    is_new = F.col("refresh_no") == store.commit(FACT_TABLE).notes["refresh_no"]
    return fact.withColumn("is_new", is_new).drop("refresh_no")


def read_rates(store: TableStore) -> DataFrame:
    """Return the monthly exchange rates used by `read_fact`."""
    return _read_state(store, RATES_TABLE)


def is_newer_than_rebuild(store: TableStore) -> bool:
    """Return whether batches have been applied incrementally since `gold_export_fact` was last rebuilt."""
    commit = store.commit(FACT_TABLE)
    return commit is not None and commit.notes["after_rebuild"] >= _get_rebuild_version(
        store
    )


def _get_rebuild_version(store: TableStore) -> int:
    commit = store.commit("gold_export_fact")
    return commit.version if commit else 0


def _get_state_store(store: TableStore) -> TableStore:
    return TableStore(store.spark, f"{store.root.path}/{FACT_TABLE}/state")


def _read_state(store: TableStore, name: str) -> DataFrame:
    return _get_state_store(store).read(
        name, store.commit(FACT_TABLE).notes["state_versions"][name]
    )


def _batch_ids(bronze: DataFrame, known_ids: Sequence[str] | None) -> list[str]:
    """Return sorted batch ids. Safe to collect: there is one id per ingestion run, regardless of row count."""
    return sorted(
        known_ids
        or [row["batch_id"] for row in bronze.select("batch_id").distinct().collect()]
    )


def _merge_records(
    codes: DataFrame, stored: DataFrame, records: DataFrame
) -> DataFrame:
    """Merge `records` into the `stored` month partitions. `records` must include the full history of reopened codes."""
    bounds = codes.select("tariff_code", "safe_low", "safe_high", "is_reopened")
    combined = join_lookup(
        union_all([stored.withColumn("was_stored", F.lit(True)), records]),
        bounds,
        ["tariff_code"],
    )
    # Stored rows of a reopened code are used only to preserve each key's earliest `refresh_no`.
    is_included = ~(F.col("is_reopened") & F.col("was_stored").isNotNull())
    is_unsettled = F.when(
        is_included & (F.col("kind") == _RECORD), ~is_in_safe_range()
    ).otherwise(False)
    amounts = {
        name: F.when(is_included & ~is_unsettled, F.col(name)).otherwise(0.0)
        for name in ("fob_usd", "weight_kg")
    }
    sums = combined.groupBy(*FACT_KEYS, MONTH_PARTITION).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items()),
        F.min("refresh_no").alias("refresh_no"),
        F.when(F.bool_or(is_unsettled), _PART).otherwise(_WHOLE).alias("kind"),
    )
    return (
        union_all([sums, combined.where(is_unsettled)])
        .select(*_STORED_COLUMNS)
        .hint("rebalance", MONTH_PARTITION)
    )


def _update_code_stats(
    records: DataFrame, previous_stats: DataFrame | None
) -> DataFrame:
    """Add `records` to each tariff code's statistics, recomputing its safe range if missing or invalidated."""
    new_bounds = safe_range()
    null_bounds = dict.fromkeys(new_bounds, F.lit(None).cast("double"))
    moments = (
        records.groupBy("tariff_code").agg(*price_moments()).withColumns(null_bounds)
    )
    partial_stats = (
        moments if previous_stats is None else union_all([previous_stats, moments])
    )
    pooled = pooled_moments(
        partial_stats, *(F.max(bound).alias(bound) for bound in new_bounds)
    )
    price_stats = pooled.withColumn("is_reopened", is_safe_range_invalidated())
    is_range_valid = F.col("safe_low").isNotNull() & ~F.col("is_reopened")
    return price_stats.withColumns(
        {
            bound: F.when(is_range_valid, F.col(bound)).otherwise(new_bounds[bound])
            for bound in new_bounds
        }
    )
