"""Near-duplicate detection: SetSketch registers generate candidates, which are verified on full shingle sets."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stonetrade.llm.kernels.arrays import binary_parts, struct_array
from stonetrade.llm.kernels.sketches import Banding, SetSketch
from stonetrade.llm.support.batches import apply_kernel
from stonetrade.llm.support.documents import (
    KEY,
    key_columns,
    temp_column_name,
    text_bytes,
    text_hash,
    join_findings,
)
from stonetrade.llm.support.linking import (
    UNIT_FIELDS,
    describe_sets,
    with_first_doc_in_cluster,
)
from stonetrade.llm.support.workspace import Workspace


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.99999,
    max_registers: int = 256,
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `text_hash`, `n_shingles`, `component_id` and `kept` per input row.

    Text is split on ASCII whitespace, with A-Z lowercased. Two documents are linked if the Jaccard
    similarity of their shingle sets is at least `threshold`. `component_id` is the minimum ID in
    the connected component, and only that document is `kept`.

    Candidate pairs share an LSH band of registers. Banding is tuned so that a pair exactly at the
    threshold becomes a candidate with probability `recall`, and more similar pairs with higher
    probability. Candidates are pruned by the joint likelihood of all registers and the rest are
    compared exactly, so no link is based on an estimate.

    Text with fewer than `shingle_words` words forms a single shingle. Null or blank text has no
    shingles and is never linked. Rows with a null ID are never linked either; they are kept with a
    null component. Rows with duplicate IDs are each evaluated on their own text, which is never
    truncated. Empty input returns an empty DataFrame.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    sketcher = SetSketch(
        shingle_words, threshold, Banding.tuned(threshold, recall, max_registers)
    )

    def sketch_texts(texts: pa.Array) -> pa.Array:
        shingle_sets = sketcher.shingle_sets(texts.to_pylist())
        lengths = binary_parts(texts).sizes.astype(np.int32)
        return struct_array(
            begin=np.zeros_like(lengths),
            end=lengths,
            **describe_sets(shingle_sets, sketcher),
        )

    sketch_column = apply_kernel(
        docs.sparkSession, sketch_texts, text_bytes(), f"struct<{UNIT_FIELDS}>"
    )
    output_columns = [
        F.col("size").alias("n_shingles"),
        F.col("first_doc").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.col("first_doc")).alias("kept"),
    ]
    with Workspace() as workspace:
        sketches_df = workspace.store(
            docs.select(*key_columns(), sketch_column.alias("unit")).select(
                *KEY, "unit.*"
            )
        )
        return workspace.result(
            with_first_doc_in_cluster(sketches_df, docs, sketcher, workspace).select(
                *KEY, *output_columns
            )
        )


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, with all columns, deduplicated by ID and text.

    The clustering results identify rows with the same ID and text, so only their text is shuffled.
    """
    key_counts_df = find_near_duplicates(docs, **options).groupBy(*KEY, "kept").count()
    with Workspace() as workspace:
        duplicate_keys_df = workspace.result(
            key_counts_df.where("NOT kept OR count > 1")
        )
    kept_column = temp_column_name(docs)
    hash_column = temp_column_name(docs)
    flagged_df = join_findings(
        docs, duplicate_keys_df, lambda finding: {kept_column: finding["kept"]}
    )
    deduplicated_df = flagged_df.where(F.col(kept_column).isNull())
    if not duplicate_keys_df.where("kept").isEmpty():
        exact_duplicates_df = flagged_df.where(F.col(kept_column)).withColumn(
            hash_column, text_hash()
        )
        deduplicated_df = deduplicated_df.union(
            exact_duplicates_df.dropDuplicates(["doc_id", hash_column]).drop(
                hash_column
            )
        )
    return deduplicated_df.drop(kept_column)
