"""Cluster similar texts from their sketches, without enumerating all pairs in an LSH bucket.

Identical sets are first deduplicated into one *item*. Items that match in a band share a *bucket*,
and each is assigned to a bounded-size *block* within its heaviest bucket. A task compares one block
with a bounded batch of candidates (a *tile*), and emits only the edges that merge two components.

1. Every block is compared within itself and with the leaders of its buckets. This connects a
   group of duplicates of any size in linear time.
2. Where a bucket still spans several components, the *outliers* (items outside its heaviest
   component) are compared with the bucket's other blocks.
3. That would be quadratic in a *skewed* bucket with many outliers. Its items are rebucketed by their
   rarest shingles (`rare_shingles.py`), and the first two steps are repeated on those buckets.

Any two similar items in a bucket have then been compared or are already connected, so no match is lost.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stonetrade.functions.shaping import let, union_all
from stonetrade.llm.kernels import words
from stonetrade.llm.kernels.arrays import Ragged, binary_rows, prefix_sums
from stonetrade.llm.kernels.sketches import REGISTER, Banding, Sketcher
from stonetrade.llm.support.batches import SLICE_BYTES
from stonetrade.llm.support.documents import KEY, with_excerpts
from stonetrade.llm.support.graph import find_connected_components
from stonetrade.llm.support.groups import (
    explode_salts,
    with_salt,
    salt_bitmask,
    with_group_totals,
)
from stonetrade.llm.support.rare_shingles import rare_shingle_buckets
from stonetrade.llm.support.workspace import Workspace

SET_FIELDS = "fingerprint: binary, size: long, sketch: binary"
UNIT_FIELDS = f"begin: int, end: int, {SET_FIELDS}"

# An item's weight is its shingle count plus a fixed overhead, which bounds both the bytes and the rows of a block.
BLOCK_WEIGHT = 1 << 18
_ITEM_WEIGHT = 512
_BLOCKS_PER_PARTY = 8
# A bucket is skewed if its outliers do not fit in one tile. This affects only performance, never the clusters.
CROWD_WEIGHT = BLOCK_WEIGHT
_LINKS_PER_BATCH = 10_000


class _TileMember(NamedTuple):
    tile: int
    visiting: bool
    item: int
    label: int
    sketch: bytes
    excerpt: bytes


def describe_sets(sets: Ragged, sketcher: Sketcher) -> dict[str, np.ndarray | pa.Array]:
    """Compute the `SET_FIELDS` of each set."""
    fingerprints = binary_rows(words.fingerprints(sets))
    sketches = binary_rows(sketcher.sketch(sets))
    return {"fingerprint": fingerprints, "size": sets.sizes, "sketch": sketches}


def lsh_buckets(banding: Banding) -> Column:
    """Return the array of LSH bucket keys for a row's `sketch`, one per band."""
    width = banding.rows * REGISTER.itemsize
    keys = (
        f"xxhash64({band}, substring(sketch, {band * width + 1}, {width}))"
        for band in range(banding.bands)
    )
    return F.expr(f"array({', '.join(keys)})")


def with_first_doc_in_cluster(
    units: DataFrame, docs: DataFrame, sketcher: Sketcher, workspace: Workspace
) -> DataFrame:
    """Add `first_doc` to materialized spans of `docs`: the minimum doc_id in each span's similarity cluster.

    `units` must have `KEY` and `UNIT_FIELDS`. A unit with a null id or no shingles never matches.
    """
    units = with_salt(units, "doc_id")
    is_linkable = F.col("doc_id").isNotNull() & (F.col("size") > 0)
    items = workspace.store(_deduplicate_sets(units.where(is_linkable)))
    labels = _cluster_items(items, docs, sketcher, workspace).toDF("item", "label")
    matched = items.join(labels, "item", "left").where(
        F.col("label").isNotNull() | F.col("copied")
    )
    matched = matched.select(
        "fingerprint", "doc_id", F.col("salts").alias("unit_salts"), _component_label()
    )
    clusters = with_group_totals(
        matched, "label", "fingerprint", {"first_doc": F.min("doc_id")}
    )
    lookup = explode_salts(
        clusters.select("fingerprint", "first_doc", F.col("unit_salts").alias("salts"))
    )
    first_doc = F.coalesce(F.when(is_linkable, F.col("first_doc")), "doc_id")
    return (
        units.join(lookup, ["fingerprint", "salt"], "left")
        .withColumn("first_doc", first_doc)
        .drop("salt")
    )


def _cluster_items(
    items: DataFrame, docs: DataFrame, sketcher: Sketcher, workspace: Workspace
) -> DataFrame:
    edges = []

    def add_edges(
        assignments: DataFrame, block_items: DataFrame, among_residents: bool
    ) -> None:
        edges.append(
            workspace.store(
                _verify_candidates(assignments, block_items, sketcher, among_residents)
            )
        )

    def compare_with_leaders(
        members: DataFrame, block_items: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Compare each block internally and with its leaders, then return the components and unresolved cells."""
        add_edges(_assign_leader_tiles(block_items), block_items, among_residents=True)
        labels = find_connected_components(union_all(edges), workspace)
        return labels, workspace.store(
            _find_unresolved_cells(members, block_items, labels)
        )

    members = workspace.store(_find_shared_buckets(items, sketcher.banding))
    with Workspace() as scratch:
        spans = scratch.store(
            _assign_blocks(members).join(
                items.select("item", *KEY, "begin", "end", "sketch"), "item"
            )
        )
        candidates = workspace.store(with_excerpts(spans, docs))
    labels, cells = compare_with_leaders(members, candidates)
    skew_flags = {row.crowded for row in cells.select("crowded").distinct().collect()}
    if False in skew_flags:
        add_edges(
            _assign_unresolved_tiles(cells.where("NOT crowded")),
            candidates,
            among_residents=False,
        )
    if True in skew_flags:
        skewed = candidates.join(
            cells.where("crowded").select(F.explode("residents.item").alias("item")),
            "item",
            "semi",
        )
        rebucketed = rare_shingle_buckets(skewed, sketcher, workspace)
        if not rebucketed.isEmpty():
            # The item with the highest reach has the least unique content, so as leader it matches the most items.
            members = workspace.store(
                _with_bucket_leaders(
                    rebucketed, F.max(F.struct("reach", "item"))["item"]
                )
            )
            reassigned = workspace.store(
                _assign_blocks(members).join(
                    candidates.select("item", "sketch", "excerpt"), "item"
                )
            )
            _, cells = compare_with_leaders(members, reassigned)
            add_edges(
                _assign_unresolved_tiles(cells), reassigned, among_residents=False
            )
    return (
        find_connected_components(union_all(edges), workspace) if skew_flags else labels
    )


def _deduplicate_sets(units: DataFrame) -> DataFrame:
    first = F.min(F.struct(*KEY, "begin", "end", "size", "sketch")).alias("first")
    sets = units.groupBy("fingerprint").agg(
        first, (F.count("*") > 1).alias("copied"), salt_bitmask()
    )
    # The generated ids are stable once materialized, and the clusters do not depend on their values.
    return sets.select(
        F.monotonically_increasing_id().alias("item"),
        "fingerprint",
        "copied",
        "salts",
        "first.*",
    )


def _find_shared_buckets(items: DataFrame, banding: Banding) -> DataFrame:
    return _with_bucket_leaders(
        items.select("item", "size", F.explode(lsh_buckets(banding)).alias("bucket")),
        F.min("item"),
    )


def _with_bucket_leaders(bucketed: DataFrame, leader: Column) -> DataFrame:
    """Return the members of multi-item buckets, with their bucket's `leader`, `load` and `n_members`."""
    members = bucketed.withColumn("weight", F.col("size") + _ITEM_WEIGHT).drop("size")
    totals = {"leader": leader, "load": F.sum("weight"), "n_members": F.count("*")}
    return with_group_totals(members, "bucket", "item", totals, F.count("*") > 1)


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Assign each item to a `block` within its heaviest bucket, and collect the `leaders` of all its buckets."""
    block_index = F.pmod(F.xxhash64("item"), F.ceil(F.col("home.load") / BLOCK_WEIGHT))
    heaviest_bucket = F.max(F.struct("load", "bucket")).alias("home")
    item_buckets = members.groupBy("item").agg(
        heaviest_bucket, F.collect_set("leader").alias("leaders")
    )
    return item_buckets.select(
        "item", F.xxhash64("home.bucket", block_index).alias("block"), "leaders"
    )


def _assign_leader_tiles(candidates: DataFrame) -> DataFrame:
    assignments = candidates.select(
        "block", F.explode(F.array_append("leaders", F.col("item"))).alias("item")
    ).distinct()
    return assignments.select("block", "block", "item", "item").toDF(
        "host", "tile", "item", "label"
    )


def _find_unresolved_cells(
    members: DataFrame, candidates: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return one cell per (bucket, block) for buckets that span multiple components and blocks.

    `residents` lists the cell's members, and `strays` lists the outliers among them.
    """
    item_blocks = candidates.join(labels.toDF("item", "label"), "item", "left").select(
        "item", "block", _component_label()
    )
    non_leaders = members.where(
        (F.col("item") != F.col("leader")) & (F.col("n_members") > 2)
    )
    salted = with_salt(non_leaders.join(item_blocks, "item"), "item")
    component_stats = salted.groupBy("bucket", "label").agg(
        F.sum("weight").alias("weight"),
        F.min("block").alias("low"),
        F.max("block").alias("high"),
        salt_bitmask(),
    )
    outlier_weight = F.sum("weight") - F.max("weight")
    # Round to a power of two so that buckets of similar size assign an outlier to the same shard.
    n_shards = F.greatest(
        outlier_weight / (_BLOCKS_PER_PARTY * BLOCK_WEIGHT), F.lit(1.0)
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        (outlier_weight > CROWD_WEIGHT).alias("crowded"),
        F.pow(2, F.floor(F.log2(n_shards))).cast("long").alias("n_parties"),
        F.max(F.struct("weight", "label"))["label"].alias("main"),
        F.bit_or("salts").alias("salts"),
        ((F.count("*") > 1) & (F.min("low") < F.max("high"))).alias("unsettled"),
    )
    member = F.struct("item", "label", "weight")
    outliers = F.collect_list(F.when(F.col("label") != F.col("main"), member)).alias(
        "strays"
    )
    unresolved = salted.join(
        explode_salts(bucket_stats.where("unsettled")), ["bucket", "salt"]
    )
    cells = unresolved.groupBy("bucket", "crowded", "n_parties", "block")
    return cells.agg(F.collect_list(member).alias("residents"), outliers)


def _assign_unresolved_tiles(cells: DataFrame) -> DataFrame:
    """Build the tiles that compare each bucket's outliers with its blocks.

    Outliers are hashed into shards (`party`) of a few blocks' weight, which also spreads a hot bucket
    across tasks. Each block merges the same-numbered shards from all its buckets, so it is shuffled
    once for many outliers, then splits them into as many chunks (`turn`) as their weight requires.
    """
    outliers = cells.select("bucket", "n_parties", F.explode("strays").alias("stray"))
    shard = F.pmod(F.xxhash64("stray.item"), "n_parties").alias("party")
    shards = outliers.groupBy("bucket", shard).agg(
        F.collect_list("stray").alias("strays")
    )
    blocks = cells.select(
        "bucket",
        F.col("block").alias("host"),
        "residents",
        _explode_range("n_parties").alias("party"),
    )
    grouped = blocks.join(shards, ["bucket", "party"]).groupBy("host", "party")
    merged = grouped.agg(
        *(
            _deduplicate_members(F.flatten(F.collect_list(name))).alias(name)
            for name in ("strays", "residents")
        )
    )
    weight = F.aggregate(
        "strays", F.lit(0).cast("long"), lambda acc, outlier: acc + outlier["weight"]
    )
    chunks = merged.withColumn("n_turns", F.ceil(weight / BLOCK_WEIGHT)).withColumn(
        "turn", _explode_range("n_turns")
    )
    chunk_outliers = F.filter(
        "strays",
        lambda x: F.pmod(F.xxhash64("host", x["item"]), "n_turns") == F.col("turn"),
    )
    tile = F.xxhash64("host", "party", "turn").alias("tile")
    return chunks.select(
        "host",
        tile,
        F.inline_outer(_deduplicate_members(F.concat("residents", chunk_outliers))),
    )


def _verify_candidates(
    assignments: DataFrame,
    candidates: DataFrame,
    sketcher: Sketcher,
    among_residents: bool,
) -> DataFrame:
    """Compare the items within each `tile` and return the verified edges (`left`, `right`)."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            member
            for batch in batches
            for member in map(
                _TileMember, *(column.to_pylist() for column in batch.columns)
            )
        )
        tiles = (list(tile) for _, tile in groupby(rows, attrgetter("tile")))
        tile_batches = _batch_tiles(tile for tile in tiles if len(tile) > 1)
        edges = (
            edge
            for tile_batch in tile_batches
            for edge in _find_spanning_edges(tile_batch, sketcher, among_residents)
        )
        while edge_batch := list(islice(edges, _LINKS_PER_BATCH)):
            yield pa.record_batch(
                [pa.array(endpoints, pa.int64()) for endpoints in zip(*edge_batch)],
                ["left", "right"],
            )

    members = (
        assignments.join(candidates, "item")
        .withColumn("visiting", F.col("block") != F.col("host"))
        .select(*_TileMember._fields)
    )
    partitioned = members.repartition("tile").sortWithinPartitions(
        "tile", "visiting", "item"
    )
    return partitioned.mapInArrow(find_edges, "left long, right long")


def _batch_tiles(
    tiles: Iterable[list[_TileMember]],
) -> Iterator[list[list[_TileMember]]]:
    """Group tiles into batches of about `SLICE_BYTES` to hash together, since most have only two or three items."""
    batch, batch_bytes = [], 0
    for tile in tiles:
        batch.append(tile)
        batch_bytes += sum(len(member.excerpt) + len(member.sketch) for member in tile)
        if batch_bytes >= SLICE_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _find_spanning_edges(
    tiles: list[list[_TileMember]], sketcher: Sketcher, among_residents: bool
) -> Iterator[tuple[int, int]]:
    """Yield the edges that merge two components within a tile.

    Each item is compared with the preceding items of the tile's own block that share a band but not a component.
    """
    members = [member for tile in tiles for member in tile]
    sketches = np.frombuffer(
        b"".join(member.sketch for member in members), REGISTER
    ).reshape(len(members), -1)
    bands = sketcher.banding.keys(sketches)
    sets = _ShingleSets([member.excerpt for member in members], sketcher)
    for offset, tile in zip(accumulate(map(len, tiles), initial=0), tiles):
        labels = np.array([member.label for member in tile])
        n_local = sum(not member.visiting for member in tile)
        for i in range(1 if among_residents else n_local, len(tile)):
            probe = offset + i
            candidates = offset + np.flatnonzero(labels[: min(i, n_local)] != labels[i])
            candidates = candidates[(bands[candidates] == bands[probe]).any(axis=1)]
            if not len(candidates):
                continue
            candidates = candidates[
                sketcher.plausible(
                    sketches[probe],
                    sets.sizes[probe],
                    sketches[candidates],
                    sets.sizes[candidates],
                )
            ]
            matches = sets.similar_to(probe, candidates) - offset
            while len(matches := matches[labels[matches] != labels[i]]):
                labels[labels == labels[i]] = labels[matches[0]]
                yield tile[matches[0]].item, tile[i].item


class _ShingleSets:
    """The full shingle sets of a batch of texts, dictionary-encoded so that membership is an array lookup."""

    def __init__(self, texts: Sequence[bytes], sketcher: Sketcher):
        sets = sketcher.shingle_sets(texts)
        shingles, shingle_ids = np.unique(sets.values, return_inverse=True)
        self.sizes = sets.sizes
        self._sets = list(Ragged(shingle_ids, sets.bounds))
        self._marks = np.full(len(shingles), -1, np.int32)
        self._threshold = sketcher.exact_threshold

    def similar_to(self, one: int, others: np.ndarray) -> np.ndarray:
        if not len(others):
            return others
        self._marks[self._sets[one]] = one
        is_shared = (
            self._marks[
                np.concatenate([self._sets[other] for other in others.tolist()])
            ]
            == one
        )
        intersection = np.add.reduceat(
            is_shared, prefix_sums(self.sizes[others])[:-1], dtype=np.int64
        )
        union = self.sizes[one] + self.sizes[others] - intersection
        return others[
            intersection * self._threshold.denominator
            >= union * self._threshold.numerator
        ]


def _component_label() -> Column:
    """Return the component label, defaulting to the item's own id if it has no edges."""
    return F.coalesce("label", "item").alias("label")


def _explode_range(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))


def _deduplicate_members(members: Column) -> Column:
    """Deduplicate members by `item` using a sort, because `array_distinct` is quadratic on structs."""

    def drop_adjacent_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda member, i: ~member["item"].eqNullSafe(F.get(ordered, i - 1)["item"]),
        )

    return let(F.sort_array(members), drop_adjacent_duplicates)
