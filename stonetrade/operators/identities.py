"""Entity resolution for names and codes that refer to the same product or country."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stonetrade.distributed.components import connected_components
from stonetrade.distributed.joins import join_lookup
from stonetrade.distributed.ranking import label_of_largest, with_position
from stonetrade.functions.shaping import explode_with_position
from stonetrade.functions.text import plain_form
from stonetrade.storage.scratch import materialize

_DELETION_HASH_COLUMNS = ("stem_high", "stem_low")


def country_alias_groups(bronze: DataFrame) -> DataFrame:
    """Assign each (country code, name) pair to a group of aliases connected by shared codes or names.

    Each group is identified by its minimum code and its most frequent name.
    """
    valid_records = bronze.where(
        F.col("country_code").isNotNull() & F.col("country_name").isNotNull()
    )
    pairs = materialize(
        valid_records.groupBy("country_code", "country_name").agg(
            F.count("*").alias("records")
        )
    )

    # Linking each of a name's codes to its minimum code connects them all with only one edge per pair.
    min_codes = pairs.groupBy("country_name").agg(F.min("country_code").alias("right"))
    edges = join_lookup(pairs, min_codes, ["country_name"]).select(
        F.col("country_code").alias("left"), "right"
    )
    components = connected_components(
        edges.where(F.col("left") != F.col("right"))
    ).toDF("country_code", "group_code")
    members = join_lookup(pairs, components, ["country_code"]).withColumn(
        "group_code", F.coalesce("group_code", "country_code")
    )

    name_counts = members.groupBy("group_code", "country_name").agg(
        F.sum("records").alias("records"), F.count("*").alias("pairs")
    )
    groups = name_counts.groupBy("group_code").agg(
        label_of_largest(F.col("country_name"), F.col("records")).alias("group_name"),
        F.sum("pairs").alias("group_pairs"),
    )
    return join_lookup(members, groups, ["group_code"]).select(
        *pairs.columns, *groups.columns
    )


def with_country_group(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add `group_code` and `group_name` by looking up `country_code`, falling back to `country_name`.

    A code that never appears with a name forms its own group, as does a name that never appears with a code.
    """
    enriched = df
    for key in ("country_code", "country_name"):
        group_lookup = aliases.select(
            key, F.struct("group_code", "group_name").alias(f"by_{key}")
        ).distinct()
        enriched = join_lookup(enriched, group_lookup, [key])
    singleton_group = F.struct(
        F.col("country_code").alias("group_code"),
        F.col("country_name").alias("group_name"),
    )
    group = F.coalesce("by_country_code", "by_country_name", singleton_group)
    return enriched.withColumn("group", group).select(*df.columns, "group.*")


def product_spelling_map(bronze: DataFrame) -> DataFrame:
    """Map each bulletin product name to the most frequent spelling within edit distance 1 after normalization.

    All near matches are counted without generating pairs; see `_aggregate_within_one_edit`. Names and
    normalized forms are shuffled as fixed-size IDs, so the cost is linear in the length of a name.
    """
    valid_records = bronze.where(F.col("produto").isNotNull())
    name_counts = valid_records.groupBy(F.col("produto").alias("product")).agg(
        F.count("*").alias("lines")
    )
    # In any set of names, the one with the lowest position is the preferred spelling.
    ranked = with_position(name_counts, [], [F.desc("lines"), F.asc("product")])
    normalized = ranked.withColumn("form", plain_form(F.col("product")))
    names = materialize(normalized.withColumn("form_id", F.unhex(F.sha2("form", 224))))

    forms = names.groupBy("form_id").agg(
        F.first("form").alias("form"),
        F.count("*").alias("names"),
        F.min("position").alias("best"),
    )
    with_match_stats = join_lookup(
        names, _aggregate_within_one_edit(forms), ["form_id"]
    )
    mapped = join_lookup(
        with_match_stats,
        names.select("position", "product").toDF("best", "preferred"),
        ["best"],
    )
    return mapped.select(
        "product", "lines", "preferred", (F.col("names") - 1).alias("close_names")
    )


def _aggregate_within_one_edit(forms: DataFrame) -> DataFrame:
    """For each form, sum `names` and take the minimum `best` over forms within edit distance 1, including itself.

    Uses symmetric delete matching. A normalized form has one deletion variant per character position
    (`gap`), plus the unmodified form at gap 0. Two forms differ by a substitution if and only if they
    share a variant and a gap, and by an insertion or deletion if one is a variant of the other. Each form
    therefore only needs its own variants' totals. A variant has at most one form per gap and alphabet character.
    """
    name_count = F.col("names")
    best_position = F.col("best")
    is_original = F.col("gap") == 0
    # Deleting either character of a doubled pair gives the same variant, so count only the first deletion.
    is_deletion = ~is_original & ~F.col("repeats_letter")
    variant_window = Window.partitionBy(*_DELETION_HASH_COLUMNS)
    variant_gap_window = Window.partitionBy(*_DELETION_HASH_COLUMNS, "gap")

    def aggregate_indel_matches(
        aggregate: Callable[[Column], Column], metric: Column
    ) -> Column:
        longer = aggregate(F.when(is_deletion, metric)).over(variant_window)
        shorter = aggregate(F.when(is_original, metric)).over(variant_window)
        return F.when(is_original, longer).when(is_deletion, shorter)

    variants = _stems(forms).withColumns(
        {
            "other_names": F.zeroifnull(aggregate_indel_matches(F.sum, name_count)),
            "other_best": aggregate_indel_matches(F.min, best_position),
        }
    )
    # Count a form's own names only once, at gap 0, where it is the only row in its window partition.
    same_length_count = F.sum(name_count).over(variant_gap_window) - F.when(
        is_original, 0
    ).otherwise(name_count)
    match_stats = variants.select(
        "form_id",
        (same_length_count + F.col("other_names")).alias("names"),
        F.least(F.min(best_position).over(variant_gap_window), "other_best").alias(
            "best"
        ),
    )
    return (
        match_stats.where(name_count > 0)
        .groupBy("form_id")
        .agg(F.sum(name_count).alias("names"), F.min(best_position).alias("best"))
    )


def _stems(forms: DataFrame) -> DataFrame:
    """Return one row per form and deletion position (`gap`), with a 128-bit hash of the deletion variant.

    A string's hash is the XOR of its (position, character) hashes. A deletion shifts later characters
    left by one, so two cumulative XORs give every variant's hash without building the strings.
    """
    # Append a null sentinel; deleting it yields the unmodified form.
    chars = F.array_append(
        F.regexp_extract_all("form", F.lit("(?s)."), 0), F.lit(None).cast("string")
    )
    exploded = explode_with_position(forms, chars, "place", "letter")
    position, char = F.col("place"), F.col("letter")
    form_window = Window.partitionBy("form_id").orderBy("place")

    def cumulative_xor(frame_end: int, seed: int, hash_position: Column) -> Column:
        char_hash = F.when(
            char.isNotNull(), F.xxhash64(F.lit(seed), hash_position, char)
        )
        return F.zeroifnull(
            F.bit_xor(char_hash).over(
                form_window.rowsBetween(Window.unboundedPreceding, frame_end)
            )
        )

    def hash_variant(seed: int) -> Column:
        shifted_suffix_hash = cumulative_xor(
            Window.unboundedFollowing, seed, position - 1
        ).bitwiseXOR(cumulative_xor(0, seed, position - 1))
        return cumulative_xor(-1, seed, position).bitwiseXOR(shifted_suffix_hash)

    return exploded.select(
        "form_id",
        "names",
        "best",
        F.when(char.isNull(), 0).otherwise(position).alias("gap"),
        char.eqNullSafe(F.lag(char).over(form_window)).alias("repeats_letter"),
        *(
            hash_variant(seed).alias(column)
            for seed, column in enumerate(_DELETION_HASH_COLUMNS)
        ),
    )
