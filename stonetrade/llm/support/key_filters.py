"""Bloom filters that let tasks test key membership in bounded memory, regardless of table size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stonetrade.llm.kernels.key_filter import BloomFilter, bloom_masks
from stonetrade.llm.support.batches import ship_package_to_executors

MAX_FILTER_BYTES = 1 << 25
_WORDS_PER_KEY = 2


def build_key_filter(
    df: DataFrame, column: str, max_bytes: int = MAX_FILTER_BYTES
) -> BloomFilter:
    """Build a Bloom filter from a materialized column of longs using a distributed aggregation.

    An overloaded filter has more false positives, but no false negatives.
    """
    ship_package_to_executors(df.sparkSession)
    n_words = 1 << min(
        (_WORDS_PER_KEY * df.count()).bit_length(), (max_bytes // 16).bit_length()
    )

    def compute_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_indices, masks = bloom_masks(batch[0].to_numpy(), n_words)
            yield pa.record_batch(
                {"place": word_indices.astype(np.int32), "bits": masks.view(np.int64)}
            )

    masks_df = df.select(column).mapInArrow(compute_masks, "place int, bits long")
    word_indices, masks = (
        masks_df.groupBy("place").agg(F.bit_or("bits")).toArrow().columns
    )
    filter_words = np.zeros(n_words, np.uint64)
    filter_words[word_indices.to_numpy()] = masks.to_numpy().view(np.uint64)
    return BloomFilter(filter_words)
