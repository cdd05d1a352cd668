"""Point-in-time yearly indicators for each past load, and a breakdown of the changes between loads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stonetrade.distributed.joins import join_lookup
from stonetrade.distributed.spans import SPAN_COLUMNS, partial_sums_per_step
from stonetrade.functions.months import month_number
from stonetrade.functions.shaping import union_all
from stonetrade.operators import cleaning, vulnerability
from stonetrade.operators.replay import Replay, replay_loads
from stonetrade.operators.vulnerability import MEMBER_COLUMNS, member_totals
from stonetrade.storage.scratch import materialize

_KEYS = ["step", "year"]
_CODE_STEP_KEYS = ["tariff_code", "step"]
_MEMBER_VALUE_COLUMNS = [f"fob_by_{member}" for member in MEMBER_COLUMNS]
_MOVEMENT_COLUMNS = (
    "loaded_records",
    "loaded_fob",
    "repaired_records",
    "repair_change",
    "restored_records",
    "restore_change",
    "revalue_change",
)


def indicator_history(bronze: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute the yearly totals and vulnerability index as of each export batch.

    The result matches a full rebuild per batch without running one. Records are aggregated by the span
    of loads over which their outlier status is valid, and only the sums are carried forward: reported
    value for non-outliers, and weight for outliers, which is valued at each load's mean price.
    """
    replay = replay_loads(bronze)
    dated_records = replay.verdicts.where(F.col("year").isNotNull())
    is_outlier = F.col("is_outlier")

    def carry_totals_forward(records: DataFrame, *keys: str) -> DataFrame:
        return partial_sums_per_step(
            member_totals(records, [*keys, *SPAN_COLUMNS]),
            [*keys, *MEMBER_COLUMNS],
            _MEMBER_VALUE_COLUMNS,
        )

    outlier_weights = carry_totals_forward(
        dated_records.where(is_outlier).withColumn("fob_usd", F.col("weight_kg")),
        "tariff_code",
        "year",
    )
    imputed_values = {
        name: F.col(name) * F.col("mean_price") for name in _MEMBER_VALUE_COLUMNS
    }
    repaired = join_lookup(outlier_weights, replay.prices, _CODE_STEP_KEYS).withColumns(
        imputed_values
    )
    partial_sums = union_all(
        [carry_totals_forward(dated_records.where(~is_outlier), "year"), repaired]
    )
    totals = materialize(
        partial_sums.groupBy(*_KEYS, *MEMBER_COLUMNS).agg(
            *(F.sum(name).alias(name) for name in _MEMBER_VALUE_COLUMNS)
        )
    )

    index_scores = vulnerability.score_components(
        vulnerability.components_from_totals(totals, _KEYS)
    )
    yearly_totals = _yearly_values(totals, _rates_per_step(quotes, replay))
    return _replace_step_with_batch_id(
        yearly_totals.join(
            index_scores.select(*_KEYS, "index_value", "risk_level"), _KEYS
        ),
        replay,
    )


def restatement_bridge(bronze: DataFrame) -> DataFrame:
    """Reconcile `opening_fob` (before the batch) to `closing_fob` for each export batch and non-null year.

    - `loaded_records`, `loaded_fob`: valid records added by the batch, valued as of that batch.
    - `repaired_records`, `repair_change`: existing records that became outliers.
    - `restored_records`, `restore_change`: former outliers restored to their reported value.
    - `revalue_change`: records that remained outliers, revalued at their tariff code's new mean price.

    Each year has a row for every batch from its first valid record onward, even if nothing changed.
    """
    replay = replay_loads(bronze)
    step = F.col("step")
    weight = F.col("weight_kg")
    value = F.col("fob_usd")
    mean = F.col("mean_price")
    previous_mean = F.col("mean_before")
    is_outlier = F.col("is_outlier")
    code_window = Window.partitionBy("tariff_code").orderBy("step")
    previous_stats = {
        "mean_before": F.lag("mean_price").over(code_window),
        "std_before": F.lag("std_price").over(code_window),
    }
    price_stats = materialize(replay.prices.withColumns(previous_stats))

    # A record's outlier status can only change at the start of a span.
    dated_records = replay.verdicts.where(F.col("year").isNotNull()).withColumn(
        "step", F.col("first_step")
    )
    span_starts = join_lookup(dated_records, price_stats, _CODE_STEP_KEYS)
    is_new = step == F.col("load_step")
    was_outlier = ~is_new & cleaning.is_price_outlier(
        cleaning.unit_price(), previous_mean, F.col("std_before")
    )
    is_repaired = ~is_new & is_outlier & ~was_outlier
    is_restored = was_outlier & ~is_outlier
    changes = span_starts.groupBy(*_KEYS).agg(
        F.count_if(is_new).alias("loaded_records"),
        F.sum(F.when(is_new, F.when(is_outlier, mean * weight).otherwise(value))).alias(
            "loaded_fob"
        ),
        F.count_if(is_repaired).alias("repaired_records"),
        F.sum(F.when(is_repaired, mean * weight - value)).alias("repair_change"),
        F.count_if(is_restored).alias("restored_records"),
        F.sum(F.when(is_restored, value - previous_mean * weight)).alias(
            "restore_change"
        ),
    )

    # An outlier is revalued at every step of its span, except the first if it only became an outlier at that step.
    outliers = span_starts.where(is_outlier).withColumn(
        "revalued_from", F.when(was_outlier, step).otherwise(step + 1)
    )
    continuing_outliers = outliers.where(
        F.col("revalued_from") <= F.col("last_step")
    ).withColumnRenamed("weight_kg", "staying_kg")
    spans = union_all(
        [outliers, continuing_outliers.withColumn("first_step", F.col("revalued_from"))]
    )
    outlier_weights = partial_sums_per_step(
        spans, ["tariff_code", "year"], ["weight_kg", "staying_kg"]
    )
    repaired = join_lookup(outlier_weights, price_stats, _CODE_STEP_KEYS).withColumns(
        {
            "fob_usd": mean * weight,
            "revalue_change": (mean - previous_mean) * F.col("staying_kg"),
        }
    )
    reported = partial_sums_per_step(
        dated_records.where(~is_outlier), ["year"], ["fob_usd"]
    )

    movement_sums = (
        F.zeroifnull(F.sum(name)).alias(name) for name in _MOVEMENT_COLUMNS
    )
    bridge = (
        union_all([changes, repaired, reported])
        .groupBy(*_KEYS)
        .agg(*movement_sums, F.sum(value).alias("closing_fob"))
    )
    opening_fob = F.lag("closing_fob", 1, 0.0).over(
        Window.partitionBy("year").orderBy("step")
    )
    return _replace_step_with_batch_id(
        bridge.select(
            *_KEYS, opening_fob.alias("opening_fob"), *_MOVEMENT_COLUMNS, "closing_fob"
        ),
        replay,
    )


def _rates_per_step(quotes: DataFrame, replay: Replay) -> DataFrame:
    """Compute the monthly average `fx_rate` from the quotes loaded as of each step."""
    rate = F.col("usd_brl")
    valid_quotes = quotes.where(
        F.col("data").isNotNull() & rate.isNotNull() & ~F.isnan(rate)
    )
    monthly = valid_quotes.groupBy(
        "batch_id", month_number(F.year("data"), F.month("data")).alias("month_no")
    )
    batch_sums = monthly.agg(F.sum(rate).alias("total"), F.count("*").alias("quotes"))

    # A quote batch takes effect at the first export batch with an equal or greater batch ID.
    batches = union_all([replay.loads, quotes.select("batch_id").distinct()])
    first_step = (
        F.min("step").over(Window.orderBy(F.desc("batch_id"))).alias("first_step")
    )
    start_steps = materialize(
        batches.select("batch_id", first_step).dropna().distinct()
    )
    spans = join_lookup(batch_sums, start_steps, ["batch_id"], "inner").withColumn(
        "last_step", F.lit(replay.last_step)
    )
    partial_sums = partial_sums_per_step(spans, ["month_no"], ["total", "quotes"])
    return partial_sums.groupBy("step", "month_no").agg(
        (F.sum("total") / F.sum("quotes")).alias("fx_rate")
    )


def _yearly_values(totals: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute yearly USD and BRL totals at each step's monthly rates, falling back to their average."""
    fallback_rates = rates.groupBy("step").agg(F.avg("fx_rate").alias("fallback_rate"))
    value = F.col("fob_by_month")
    monthly_totals = totals.where(value.isNotNull()).withColumn(
        "month_no", month_number(F.col("year"), F.col("month"))
    )
    with_rates = monthly_totals.join(rates, ["step", "month_no"], "left").join(
        fallback_rates, "step", "left"
    )
    local_value = value * F.coalesce("fx_rate", "fallback_rate")
    return with_rates.groupBy(*_KEYS).agg(
        F.sum(value).alias("total_fob_usd"), F.sum(local_value).alias("total_fob_brl")
    )


def _replace_step_with_batch_id(df: DataFrame, replay: Replay) -> DataFrame:
    """Replace the `step` column with the corresponding batch ID, `as_of_batch`."""
    with_batch_id = join_lookup(df, replay.loads, ["step"])
    return with_batch_id.select(
        F.col("batch_id").alias("as_of_batch"), *df.drop("step").columns
    )
