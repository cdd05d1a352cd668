"""Check each capture against the block and allow lists as of its fetch time, using only DataFrame functions.

A list is a timestamped change log, with the columns:

- `pattern`: a host, which also matches its subdomains, optionally with a path, which also matches its subpaths.
- `action`: `block`, `allow`, or `remove` to take the pattern off the list.
- `effective_at`, and optionally `expires_at`: the start (inclusive) and end (exclusive) of the change's validity.

Scheme, user, port, query and fragment are ignored. Host case, dot segments and percent-encoding are normalized.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stonetrade.distributed.joins import join_lookup
from stonetrade.functions.shaping import let, union_all
from stonetrade.llm.support.documents import temp_column_name
from stonetrade.llm.support.workspace import Workspace

# In increasing precedence, which breaks ties between changes with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

# Timestamps are in microseconds. They are partitioned into 30-day periods so that no task sorts a pattern's whole history.
_PERIOD_MICROS = 30 * 24 * 3600 * 10**6
_MAX_TIMESTAMP = 2**63 - 1
_AFTER_ALL_CHANGES = _MAX_TIMESTAMP - 1


def flag_blocked_captures(
    captures: DataFrame, changes: DataFrame, cell_rows: int = 50_000
) -> DataFrame:
    """Add `blocked`, `list_entry` and `listed_since` to every row of `captures` (`url`, `fetched_at`).

    The most specific entry matching the URL at its fetch time applies: the one with the longest
    host and then the longest path. An `allow` can therefore override a broader `block`.

    A URL that is null, has no host or matches no entry is not blocked. A capture without a fetch time
    is evaluated after all changes and expiries. Duplicate captures get the same result, and an empty
    list blocks nothing. Long URLs are never truncated. Existing columns with the output names are
    overwritten. Empty input gives empty output.

    The captures of a hot pattern are salted into as many cells of about `cell_rows` rows as needed
    for sorting. This setting does not affect the results.
    """
    if cell_rows < 1:
        raise ValueError("cell_rows must be at least 1")
    key_col = temp_column_name(captures)
    fetch_time = F.coalesce(_to_epoch_micros("fetched_at"), F.lit(_AFTER_ALL_CHANGES))
    visit = F.struct(F.col("url").cast("string").alias("url"), fetch_time.alias("at"))
    with Workspace() as workspace:
        intervals = workspace.store(_build_intervals(changes))
        probes = workspace.store(
            _build_probes(captures.select(visit.alias("visit")).distinct(), intervals)
        )
        candidate = F.struct(
            "n_labels", "n_segments", "target", "entry.action", "entry.begins"
        )
        matches = _join_as_of(
            probes, intervals, workspace.store(_count_salts_per_cell(probes, cell_rows))
        )
        best_matches = workspace.result(
            matches.groupBy("visit")
            .agg(F.max(candidate))
            .toDF(key_col, key_col + "_hit")
        )
    entry = F.col(key_col + "_hit")
    columns = {
        "blocked": entry["action"].eqNullSafe("block"),
        "list_entry": entry["target"],
        "listed_since": F.timestamp_micros(entry["begins"]),
    }
    return (
        join_lookup(captures.withColumn(key_col, visit), best_matches, [key_col])
        .withColumns(columns)
        .drop(*best_matches.columns)
    )


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Convert the change log to rows of `target`, `action`, `valid_from` and `valid_to` (null if open-ended).

    An entry ends when it expires or its pattern changes again, so the intervals of a target are
    disjoint. Changes without a host, a known action or a parseable date are ignored.
    """
    valid_to = F.timestamp_micros(F.nullif(F.col("ends"), F.lit(_MAX_TIMESTAMP))).alias(
        "valid_to"
    )
    return _build_intervals(changes).select(
        "target", "action", F.timestamp_micros("begins").alias("valid_from"), valid_to
    )


def _build_intervals(changes: DataFrame) -> DataFrame:
    expiry = (
        _to_epoch_micros("expires_at")
        if "expires_at" in map(str.lower, changes.columns)
        else F.lit(None)
    )
    parsed = changes.select(
        *_split_url(F.col("pattern").cast("string")),
        F.array_position(F.lit(list(ACTIONS)), F.lower(F.trim("action")))
        .cast("int")
        .alias("strictness"),
        _to_epoch_micros("effective_at").alias("begins"),
        F.coalesce(expiry, F.lit(_MAX_TIMESTAMP)).alias("expires"),
    )
    valid_changes = parsed.where(
        (F.size("labels") > 0) & (F.col("strictness") > 0) & F.col("begins").isNotNull()
    )
    sizes = F.size("labels").alias("n_labels"), F.size("segments").alias("n_segments")
    grouped = valid_changes.groupBy(
        _target(F.col("labels"), F.col("segments")), *sizes, "begins"
    )
    events = grouped.agg(
        F.max(F.struct("strictness", "expires")).alias("change"),
        _period_index("begins").alias("period"),
    )

    # Look for the next change in the same period, falling back to the first change in the target's next period.
    first_changes = events.groupBy("target", "period").agg(
        F.min("begins").alias("opening")
    )
    next_period_change = (
        F.lead("opening")
        .over(Window.partitionBy("target").orderBy("period"))
        .alias("following")
    )
    joined = events.join(
        first_changes.select("target", "period", next_period_change),
        ["target", "period"],
    )
    next_change = F.lead("begins").over(
        Window.partitionBy("target", "period").orderBy("begins")
    )
    ends = F.least(next_change, "following", "change.expires").alias("ends")
    action = F.element_at(F.lit(list(ACTIONS)), F.col("change.strictness")).alias(
        "action"
    )
    intervals = joined.select(
        "target", "n_labels", "n_segments", action, "begins", ends
    )
    return intervals.where(
        (F.col("action") != "remove") & (F.col("begins") < F.col("ends"))
    )


def _build_probes(visits: DataFrame, intervals: DataFrame) -> DataFrame:
    """Expand each visit into one row per matching `target` that has ever been on the list."""
    bounds = intervals.agg(
        F.min("n_labels"), F.max("n_labels"), F.max("n_segments")
    ).first()
    min_labels, max_labels, max_segments = (bound or 0 for bound in bounds)
    labels = F.col("labels")
    segments = F.col("segments")
    # An IP address must match in full, since its suffix is not a parent domain.
    is_ip = F.try_element_at(labels, F.lit(-1)).rlike(r"^\d+$")
    min_suffix = F.when(is_ip, F.size(labels)).otherwise(min_labels)
    max_suffix = F.least(F.size(labels), F.lit(max_labels))
    parsed = visits.select("visit", *_split_url(F.col("visit.url")))
    hosts = parsed.withColumn(
        "n_labels",
        F.explode(F.when(min_suffix <= max_suffix, F.sequence(min_suffix, max_suffix))),
    )
    depths = F.sequence(F.lit(0), F.least(F.size(segments), F.lit(max_segments)))
    suffix = F.slice(labels, F.size(labels) - F.col("n_labels") + 1, F.col("n_labels"))
    target = _target(suffix, F.slice(segments, 1, F.col("n_segments")))
    probes = hosts.withColumn("n_segments", F.explode(depths)).select(
        "visit", "n_labels", "n_segments", target
    )
    matched = join_lookup(
        probes, intervals.select("target").distinct(), ["target"], "inner"
    )
    return matched.withColumn("period", _period_index("visit.at"))


def _count_salts_per_cell(probes: DataFrame, cell_rows: int) -> DataFrame:
    """Compute the number of `salts` needed for the probes of each target and period."""
    return probes.groupBy("target", "period").agg(
        F.ceil(F.count("*") / cell_rows).alias("salts")
    )


def _join_as_of(probes: DataFrame, intervals: DataFrame, cells: DataFrame) -> DataFrame:
    """Join each probe to its target's `entry` as of the visit time, dropping unmatched probes.

    Probes are partitioned into cells by target, period and salt, and each interval is replicated to the
    cells that it overlaps. Each cell is then sorted by time and the latest interval is forward-filled.
    """
    salt = F.pmod(F.xxhash64("visit"), F.coalesce("salts", F.lit(1)))
    salted_probes = join_lookup(
        probes, cells.where(F.col("salts") > 1), ["target", "period"]
    ).withColumn("salt", salt)
    # A single-period interval joins only to that period. The rest share one slot, and a target has at most one per period.
    first = _period_index("begins")
    last = _period_index("ends - 1")
    keyed_intervals = intervals.select(
        "target",
        "action",
        "begins",
        "ends",
        F.when(first == last, first).otherwise(_MAX_TIMESTAMP),
    )
    keyed_cells = cells.withColumn(
        "slot", F.explode(F.array("period", F.lit(_MAX_TIMESTAMP)))
    )
    joined = keyed_cells.join(
        keyed_intervals.toDF("target", "action", "begins", "ends", "slot"),
        ["target", "slot"],
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    replicated = joined.where(F.col("period").between(first, last)).withColumn(
        "salt", all_salts
    )
    entries = replicated.select(
        "target", "period", "salt", F.struct("action", "begins", "ends").alias("entry")
    )
    sort_keys = F.coalesce("entry.begins", "visit.at"), F.col("entry").isNull()
    window = (
        Window.partitionBy("target", "period", "salt")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    timeline = union_all([salted_probes, entries]).withColumn(
        "entry", F.last("entry", ignorenulls=True).over(window)
    )
    return timeline.where(F.col("visit.at") < F.col("entry.ends"))


def _split_url(url: Column) -> list[Column]:
    """Split a URL into normalized host `labels` and path `segments`."""
    url_regex = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/\\?#]*@)?(\[[^\]]*\]|[^/\\?#:\s]*)[^/\\?#]*([^?#\s]*)"
    host, path = (
        _percent_decode(F.regexp_extract(url, url_regex, group)) for group in (1, 2)
    )

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return F.when(segment == "..", parent).otherwise(F.array_append(acc, segment))

    def resolve_dot_segments(raw_segments: Column) -> Column:
        resolved = F.aggregate(
            raw_segments, F.array().cast("array<string>"), apply_segment
        )
        return F.when(F.array_contains(raw_segments, ".."), resolved).otherwise(
            raw_segments
        )

    labels = F.filter(F.split(F.lower(host), r"\."), lambda label: ~label.isin("", "*"))
    segments = let(
        F.filter(F.split(path, r"[/\\]"), lambda segment: ~segment.isin("", ".")),
        resolve_dot_segments,
    )
    return [
        F.coalesce(labels, F.array()).alias("labels"),
        F.coalesce(segments, F.array()).alias("segments"),
    ]


def _percent_decode(text: Column) -> Column:
    return let(
        text,
        lambda raw: F.coalesce(
            F.try_url_decode(F.replace(raw, F.lit("+"), F.lit("%2B"))), raw
        ),
    )


def _target(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments).alias("target")


def _to_epoch_micros(col_name: str) -> Column:
    return F.unix_micros(F.col(col_name).try_cast("timestamp"))


def _period_index(micros: str) -> Column:
    return F.expr(f"({micros}) div {_PERIOD_MICROS}")
