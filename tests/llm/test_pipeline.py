import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from stonetrade.llm.queries import default_tokenizer_file
from tests.llm.corpora import (
    TextGenerator,
    assert_extra_columns_preserved,
    documents,
    get_executed_plan,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    generator = TextGenerator(14)
    # The benchmark item and the low-quality text are synthetic.
    benchmark_item, passage, duplicate, prefix, suffix = (
        generator.prose(count) for count in (30, 70, 300, 60, 60)
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_item]}),
        tmp_path / "benchmark.parquet",
    )
    rows = [(1, None), (2, generator.prose(80).replace(" ", "$$$ "))]
    rows += [(3, duplicate), (3, duplicate), (4, generator.edited(duplicate, 2))]
    rows += [
        (5, f"{generator.prose(90)} {passage}"),
        (6, f"{prefix} {passage} {suffix}"),
    ]
    rows += [
        (7, f"{generator.prose(90)} {generator.edited(benchmark_item, 1)}"),
        (8, generator.prose(50)),
        (None, generator.prose(60)),
    ]
    docs, ids_by_stage = documents(spark, rows), []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == documents(spark, []).dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        ids_by_stage.append(sorted(row.doc_id or 0 for row in docs.collect()))
    assert ids_by_stage == [
        [0, 3, 3, 4, 5, 6, 7, 8],
        *[[0, 3, 5, 6, 7, 8]] * 2,
        *[[0, 3, 5, 6, 8]] * 2,
    ]
    assert_extra_columns_preserved(encoded := docs.collect())
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    expected = dict(rows) | {6: f"{prefix}  {suffix}"}
    assert all(
        tokenizer.decode(row.token_ids) == row.text == expected[row.doc_id]
        for row in encoded
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    pq.write_table(
        pa.table({"item_id": [1], "text": [TextGenerator(15).text(20)]}),
        tmp_path / "benchmark.parquet",
    )
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded.isEmpty() and encoded.columns[-2:] == ["token_ids", "n_tokens"]


def test_pipeline_preserves_long_text_and_overwrites_conflicting_columns(
    spark, tmp_path
):
    generator = TextGenerator(25)
    long_text = generator.prose(60_000)
    passage = generator.prose(80)
    rows = [
        (1, f"{long_text}\n{passage}"),
        (2, generator.edited(long_text, 100)),
        (3, f"{passage}\n{generator.prose(90)}"),
        (4, ""),
    ]
    documents(spark, rows).selectExpr("*", "'mine' AS n_tokens").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [generator.text(20)]}),
        tmp_path / "benchmark.parquet",
    )
    assert_extra_columns_preserved(
        encoded := sorted(corpus_pipeline.run(spark, str(tmp_path)).collect())
    )
    assert [(row.doc_id, row.text) for row in encoded] == [
        rows[0],
        (3, rows[2][1].removeprefix(passage)),
    ]
    assert all(row.n_tokens == len(row.token_ids) for row in encoded)


def test_filter_stages_do_not_shuffle_text(spark):
    generator = TextGenerator(26)
    docs = documents(spark, enumerate([generator.prose(80)] * 2 + ["too short"]))
    for stage in (
        corpus_pipeline.drop_low_quality,
        corpus_pipeline.drop_near_duplicates,
    ):
        filtered = stage(spark, docs, "unused")
        assert (
            "Exchange hashpartitioning" not in get_executed_plan(filtered)
            and filtered.count() == 2
        )
