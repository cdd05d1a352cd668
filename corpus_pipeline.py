"""Corpus pipeline: quality filtering, near-duplicate and substring deduplication, decontamination, tokenization.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

`DATA_DIR` contains `documents.parquet` and `benchmark.parquet`. Each stage consumes the full output
of the previous one. The first stage drops null and empty texts, but every stage also handles them
independently, along with null and duplicate ids, texts of any length and empty input. Extra
columns pass through, except that the last stage overwrites `token_ids` and `n_tokens`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from stonetrade.llm import (
    bpe,
    decontamination,
    near_duplicates,
    quality_rules,
    substrings,
)
from stonetrade.llm.queries import default_tokenizer_file, read_table
from stonetrade.llm.support.workspace import Workspace
from stonetrade.session import build_session


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality_rules.drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id per cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words found in an earlier document, and drop documents with no words left."""
    return substrings.deduplicate_substrings(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents with BPE, adding `token_ids` and `n_tokens`."""
    return bpe.encode_texts(docs, default_tokenizer_file())


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with Workspace() as workspace:
        for stage in filter_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return workspace.result(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
