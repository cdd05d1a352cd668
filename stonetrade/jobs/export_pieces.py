"""Incrementally maintain `silver_exports` and the export fact aggregates as bronze pieces are added and removed.

A *piece* is a batch, or the latest write attempt of a streamed delivery. Pieces are immutable: a withdrawal
removes one, and a new attempt replaces one with another. Both change the price statistics, and therefore
the outlier repair of existing records. Three things keep the results exact without a full scan:

- The *ledger* stores price moments per piece and tariff code. The statistics are pooled from it,
  so removing a piece fully removes its contribution.
- Records priced within the safe range (`operators/moments.py`) are *settled*. They are written once, to their
  piece's silver partition. The few unsettled records share a partition that is re-evaluated and rewritten each run.
- The *sums* table stores each fact row's settled totals and unsettled record count. Pieces are applied
  as signed deltas, so only the affected year partitions are rewritten.

An existing piece is reprocessed from bronze only if the outlier bounds move into its settled price range.
"""

import logging
from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stonetrade.distributed.concurrency import run_concurrently
from stonetrade.distributed.joins import join_lookup
from stonetrade.functions.months import year_month
from stonetrade.functions.numeric import finite_or_null
from stonetrade.functions.shaping import union_all
from stonetrade.operators import facts, moments
from stonetrade.operators.cleaning import (
    is_valid_export,
    normalize_exports,
    repaired_value,
    unit_price,
    valid_exports,
)
from stonetrade.storage.bronze import BronzeStore
from stonetrade.storage.lake import Lake
from stonetrade.storage.partitioned import create_write_session
from stonetrade.storage.releases import Release
from stonetrade.storage.scratch import materialized
from stonetrade.storage.tables import partition_values

log = logging.getLogger(__name__)

SILVER, LEDGER, SUMS = TABLES = "silver_exports", "export_ledger", "settled_export_sums"

_UNSETTLED = "unsettled"
# Non-public silver columns: the partition key, plus the source piece and bronze value of unsettled records.
_INTERNAL_COLUMNS = ("part", "piece", "reported_fob")
_MEASURES = ("fob_usd", "weight_kg")
# A sum that drops below this fraction of its peak has lost too much precision to floating-point cancellation.
_CANCELLATION_THRESHOLD = 1e-4


def apply_pieces(
    bronze: BronzeStore, pieces: Mapping[str, str], lake: Lake, base: Release | None
) -> None:
    """Update the three `TABLES` to match the given trade `pieces`, starting from `base` or from scratch.

    Starts from the table versions recorded in `base`, so later commits from an interrupted run are ignored.
    """
    applied = set(base.inputs["trade"]) if base else set()
    added = pieces.keys() - applied
    removed = applied - pieces.keys()
    small_split_bronze = BronzeStore(
        create_write_session(bronze.spark), bronze.root.path
    )

    def read_trade_pieces(names: Collection[str]) -> DataFrame:
        return small_split_bronze.read_pieces("trade", [pieces[name] for name in names])

    entries = [_build_ledger_entries(read_trade_pieces(added))]
    if base:
        entries.append(
            lake.state.read(LEDGER, base.commits["state"][LEDGER]).where(
                ~F.col("piece").isin(removed)
            )
        )
    with materialized(union_all(entries)) as ledger, materialized(
        _compute_price_stats(ledger)
    ) as price_stats:
        reopened = _find_reopened_pieces(ledger, price_stats) if base else set()
        log.info(
            "exports: %d pieces added, %d removed, %d read again",
            len(added),
            len(removed),
            len(reopened),
        )
        to_insert = added | reopened
        to_delete = removed | reopened

        version = base.commits["silver"][SILVER] if base else None
        records = valid_exports(
            read_trade_pieces(to_insert), keep=["piece"]
        ).withColumn("may_settle", F.lit(True))
        if base:
            unsettled = lake.silver.partitions(SILVER, [_UNSETTLED], version).where(
                ~F.col("piece").isin(to_delete)
            )
            records = union_all(
                [records, unsettled.withColumn("fob_usd", F.col("reported_fob"))]
            )
        lake.silver.splice(
            SILVER,
            _classify_records(records, price_stats),
            "part",
            version,
            to_delete | {_UNSETTLED},
            _INTERNAL_COLUMNS,
        )

        inserted = _read_silver_records(lake, to_insert)
        settled = inserted.where(_is_settled())
        publish_ledger = partial(
            lake.state.publish,
            LEDGER,
            _with_settled_price_range(ledger, settled, to_insert),
        )
        run_concurrently(
            lake.spark,
            [
                publish_ledger,
                partial(_update_sums, lake, base, inserted, to_delete, set(pieces)),
            ],
        )


def dollar_fact(lake: Lake) -> DataFrame:
    """Return the export fact table in USD only. Only the few aggregates with unsettled records are shuffled."""
    sums = lake.state.in_small_splits().read(SUMS)
    unsettled = lake.silver.partitions(SILVER, [_UNSETTLED])
    is_fully_settled = (
        F.col(_UNSETTLED) == 0 if _has_unsettled_count(sums) else F.lit(False)
    )
    reaggregated = facts.dollar_fact(
        union_all([sums.where(~is_fully_settled), unsettled])
    )
    fully_settled = sums.where(is_fully_settled).withColumn(
        "year_month", year_month(F.col("year"), F.col("month"))
    )
    return fully_settled.select(*reaggregated.columns).union(reaggregated)


def reported_values(lake: Lake) -> DataFrame:
    """Return `metric_fob` subtotals that sum to the bronze total, including rejected records."""
    return lake.state.read(LEDGER).select("metric_fob")


def _build_ledger_entries(bronze: DataFrame) -> DataFrame:
    """Aggregate by piece and tariff code. Rejected records get a null code and price, so only their value counts."""
    masked = bronze.withColumns(
        {
            name: F.when(is_valid_export(), F.col(name))
            for name in ("ncm_code", "metric_kg")
        }
    )
    by_code = normalize_exports(masked, keep=["piece"]).groupBy("piece", "tariff_code")
    null_bounds = {bound: F.lit(None).cast("double") for bound in moments.safe_range()}
    total_fob = F.sum(finite_or_null(F.col("fob_usd"))).alias("metric_fob")
    return by_code.agg(*moments.price_moments(), total_fob).withColumns(null_bounds)


def _compute_price_stats(ledger: DataFrame) -> DataFrame:
    price_stats = moments.pooled_moments(
        ledger.where(F.col("tariff_code").isNotNull())
    ).withColumns(moments.safe_range())
    return price_stats.select(
        "tariff_code", "mean_price", "std_price", "safe_low", "safe_high"
    )


def _find_reopened_pieces(ledger: DataFrame, price_stats: DataFrame) -> set[str]:
    settled_ranges = ledger.select("piece", "tariff_code", "safe_low", "safe_high")
    joined = join_lookup(
        settled_ranges,
        price_stats.drop("safe_low", "safe_high"),
        ["tariff_code"],
        "inner",
    )
    return {
        piece
        for (piece,) in joined.where(moments.is_safe_range_invalidated())
        .select("piece")
        .distinct()
        .collect()
    }


def _with_settled_price_range(
    ledger: DataFrame, settled: DataFrame, inserted_pieces: set[str]
) -> DataFrame:
    """Set the min and max `settled` price, if any, on the ledger entries of `inserted_pieces`."""
    bounds = {"safe_low": F.min(unit_price()), "safe_high": F.max(unit_price())}
    by_code = settled.groupBy(F.col("part").alias("piece"), "tariff_code")
    ranges = by_code.agg(*(bound.alias(name) for name, bound in bounds.items()))
    is_inserted = F.col("piece").isin(inserted_pieces)
    updated = (
        ledger.where(is_inserted)
        .drop(*bounds)
        .join(ranges, ["piece", "tariff_code"], "left")
    )
    return union_all([ledger.where(~is_inserted), updated])


def _classify_records(records: DataFrame, price_stats: DataFrame) -> DataFrame:
    """Repair outliers and assign partitions. Unsettled records stay unsettled, as piece partitions are write-once."""
    is_unsettled = ~(F.col("may_settle").eqNullSafe(True) & moments.is_in_safe_range())
    silver_columns = {
        "fob_usd": repaired_value(F.col("mean_price"), F.col("std_price")),
        "part": F.when(is_unsettled, _UNSETTLED).otherwise(F.col("piece")),
        "piece": F.when(is_unsettled, F.col("piece")),
        "reported_fob": F.when(is_unsettled, F.col("fob_usd")),
    }
    classified = join_lookup(records, price_stats, ["tariff_code"]).withColumns(
        silver_columns
    )
    return classified.select(*facts.FACT_KEYS, *_MEASURES, *_INTERNAL_COLUMNS)


def _read_silver_records(
    lake: Lake, pieces: set[str], version: int | None = None
) -> DataFrame:
    """Read the settled and unsettled silver records for the given pieces."""
    stored = lake.silver.in_small_splits().partitions(
        SILVER, pieces | {_UNSETTLED}, version
    )
    return stored.where(_is_settled() | F.col("piece").isin(pieces))


def _is_settled() -> Column:
    return F.col("part") != _UNSETTLED


def _has_unsettled_count(sums: DataFrame) -> bool:
    """Check for the unsettled count. Legacy sums tables lack it and are unpartitioned until their pieces change."""
    return _UNSETTLED in sums.columns


def _update_sums(
    lake: Lake,
    base: Release | None,
    entered: DataFrame,
    leaving: set[str],
    pieces: set[str],
) -> None:
    if not (base and _try_adjust_sums(lake, base, entered, leaving)):
        records = _read_silver_records(lake, pieces) if base else entered
        lake.state.publish(
            SUMS, _aggregate_deltas(_to_signed_deltas(records, 1)), partition_by="year"
        )


def _try_adjust_sums(
    lake: Lake, base: Release, entered: DataFrame, leaving: set[str]
) -> bool:
    """Apply deltas to the affected year partitions. Return False if the sums must be recomputed from silver."""
    version = base.commits["state"][SUMS]
    if not _has_unsettled_count(lake.state.read(SUMS, version)):
        return False
    deleted = _read_silver_records(lake, leaving, base.commits["silver"][SILVER])
    deltas = union_all([_to_signed_deltas(entered, 1), _to_signed_deltas(deleted, -1)])
    years = partition_values(deltas, "year")
    sums = _aggregate_deltas(
        union_all([deltas, lake.state.partitions(SUMS, years, version)])
    )
    lake.state.splice(SUMS, sums, "year", version, years)
    has_precision_loss = (
        F.least(*(F.col(name) / F.col(f"peak_{name}") for name in _MEASURES))
        < _CANCELLATION_THRESHOLD
    )
    if (
        leaving
        and not lake.state.partitions(SUMS, years).where(has_precision_loss).isEmpty()
    ):
        log.info(
            "values that dwarfed the rest were removed, so the sums are taken from silver anew"
        )
        return False
    return True


def _to_signed_deltas(records: DataFrame, sign: int) -> DataFrame:
    count_conditions = {"records": _is_settled(), _UNSETTLED: ~_is_settled()}
    counts = (
        F.when(condition, sign).otherwise(0).alias(name)
        for name, condition in count_conditions.items()
    )
    amounts = {name: F.when(_is_settled(), F.col(name)) for name in _MEASURES}
    signed_amounts = ((sign * amount).alias(name) for name, amount in amounts.items())
    peaks = (amount.alias(f"peak_{name}") for name, amount in amounts.items())
    return records.select(*facts.FACT_KEYS, *counts, *signed_amounts, *peaks)


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    counts = (F.sum(name).alias(name) for name in ("records", _UNSETTLED))
    sums = {name: F.sum(name) for name in _MEASURES}
    peaks = {
        f"peak_{name}": F.greatest(F.max(f"peak_{name}"), F.sum(name))
        for name in _MEASURES
    }
    # Null out sums with no settled records left, since any remainder is rounding error.
    amounts = (
        F.when(F.sum("records") > 0, amount).alias(name)
        for name, amount in (sums | peaks).items()
    )
    keys = (key for key in facts.FACT_KEYS if key != "year_month")
    return (
        deltas.groupBy(*keys)
        .agg(*counts, *amounts)
        .where(F.col("records") + F.col(_UNSETTLED) > 0)
    )
