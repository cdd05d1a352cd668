from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from stonetrade.errors import MissingDataError
from stonetrade.plans.ingestion import scan_bronze_batches
from stonetrade.session import create_isolated_session
from stonetrade.storage.bronze import BronzeStore
from stonetrade.storage.scratch import (
    IterationMaterializer,
    materialize,
    materialized,
    scratch_root,
)
from stonetrade.storage.tables import TableStore
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.samples import add_file, export, make_df
from tests.writing import require_incremental_write


def make_year_df(*rows):
    return make_df("year int, label string", rows)


def with_failing_task(df):
    """Return the DataFrame with an extra final partition whose task fails."""
    failing_df = df.sparkSession.range(0, 1, 1, 1).where(
        F.assert_true(F.col("id") < 0, "lost executor").isNull()
    )
    return df.unionByName(failing_df.drop("id"), allowMissingColumns=True)


def test_publish_overwrites_table_and_registers_view(spark, store):
    store.publish("labels", make_year_df((2023, "old")))
    store.publish(
        "labels", make_year_df((2024, "new"), (None, "undated")), partition_by="year"
    )
    assert_same_rows(spark.table("labels"), [(2024, "new"), (None, "undated")])

    other_session = spark.newSession()
    TableStore(other_session, store.root.path).register_views()
    assert other_session.table("labels").dtypes == [
        ("year", "int"),
        ("label", "string"),
    ]


def test_failed_write_preserves_previous_version(store):
    store.publish("labels", make_year_df((2023, "old")), notes={"run": 1})
    with pytest.raises(Exception, match="lost executor"):
        store.publish(
            "labels", with_failing_task(make_year_df((2024, "half"))), notes={"run": 2}
        )
    assert collect_sorted_rows(store.read("labels")) == [(2023, "old")]
    assert store.commit("labels").notes == {"run": 1}
    assert collect_sorted_rows(
        store.publish("labels", make_year_df((2024, "new")))
    ) == [(2024, "new")]


def test_table_can_be_overwritten_from_its_own_rows(store):
    stored_df = store.publish("labels", make_year_df((2023, "a")))
    assert (
        collect_sorted_rows(store.publish("labels", stored_df.union(stored_df)))
        == [(2023, "a")] * 2
    )


def test_empty_partitioned_table_preserves_columns(store):
    assert store.publish("labels", make_year_df(), partition_by="year").columns == [
        "year",
        "label",
    ]


def test_partitioned_table_is_written_incrementally(spark, store):
    original_conf = spark.conf.getAll
    df = require_incremental_write(
        spark.range(60_000).selectExpr("id", "int(id % 3) AS year"), store.root.path
    )
    stored_df = store.publish("labels", df, partition_by="year")
    assert collect_sorted_rows(stored_df.groupBy("year").count()) == [
        (0, 20_000),
        (1, 20_000),
        (2, 20_000),
    ]
    assert spark.conf.getAll == original_conf


def test_merge_rewrites_only_affected_partitions(store):
    before_df = store.publish(
        "labels",
        make_year_df((2, "kept"), (22, "old"), (None, "old")),
        partition_by="year",
    )
    store.merge(
        "labels",
        make_year_df((22, "new"), (None, "new"), (23, "new")),
        lambda old, new: old.union(new),
        "year",
    )
    after_df = store.read("labels")
    assert_same_rows(
        after_df,
        [
            (2, "kept"),
            (22, "old"),
            (22, "new"),
            (None, "old"),
            (None, "new"),
            (23, "new"),
        ],
    )
    assert [
        Path(file).parent.name
        for file in set(before_df.inputFiles()) & set(after_df.inputFiles())
    ] == ["year=2"]


def test_superseded_versions_are_listed_but_not_deleted(store):
    store.publish("labels", make_year_df((1, "a")), partition_by="year")
    store.publish("labels", make_year_df((1, "b")), partition_by="year")
    store.merge("labels", make_year_df((2, "c")), lambda old, new: new, "year")
    assert [Path(directory).name for directory in store.superseded("labels")] == [
        "table_version=1"
    ]
    assert collect_sorted_rows(store.read("labels", version=1)) == [(1, "a")]


def test_retired_table_is_unavailable_until_republished(spark, store):
    store.publish("labels", make_year_df((1, "a")))
    store.retire("labels")
    assert store.names() == [] and not spark.catalog.tableExists("labels")
    with pytest.raises(MissingDataError, match="labels"):
        store.read("labels")
    assert collect_sorted_rows(store.publish("labels", make_year_df((2, "b")))) == [
        (2, "b")
    ]


def test_bronze_batches_are_appended_once_and_immutable(spark, tmp_path):
    bronze = BronzeStore(spark, str(tmp_path))
    assert bronze.scan("trade") is None
    bronze.append("trade", make_df("bronze_exports", [export(1.0, batch_id="007")] * 2))
    bronze.append(
        "trade",
        make_df(
            "bronze_exports",
            [export(9.0, batch_id="007"), export(2.0, batch_id="a/b: 100%")],
        ),
    )
    assert bronze.batch_ids("trade") == ["007", "a/b: 100%"]
    assert collect_sorted_rows(bronze.scan("trade"), "batch_id", "metric_fob") == [
        ("007", 1.0),
        ("007", 1.0),
        ("a/b: 100%", 2.0),
    ]
    assert collect_sorted_rows(bronze.scan("trade", "latest"), "metric_fob") == [(2.0,)]


def test_bronze_batches_are_written_incrementally(spark, tmp_path):
    bronze = BronzeStore(spark, str(tmp_path))
    df = spark.range(60_000).selectExpr(
        "double(id) AS metric_fob", "string(id % 3) AS batch_id"
    )
    bronze.append("trade", require_incremental_write(df, tmp_path))
    assert collect_sorted_rows(bronze.scan("trade").groupBy("batch_id").count()) == [
        ("0", 20_000),
        ("1", 20_000),
        ("2", 20_000),
    ]


def test_import_of_many_batches_is_parallelized_regardless_of_caller_split_size(
    spark, tmp_path
):
    # Spark counts each file as at least 4 MB, so these eight files count as 32 MB.
    add_file(
        tmp_path, "bronze_exports", [export(batch_id=f"day{n}") for n in range(140)]
    )
    for _ in range(7):
        add_file(tmp_path, "bronze_exports", [export(batch_id="large")])
    caller_session = create_isolated_session(
        spark,
        {
            "spark.sql.files.minPartitionNum": "1",
            "spark.sql.files.maxPartitionBytes": "1g",
        },
    )
    summary_df = scan_bronze_batches(
        caller_session, str(tmp_path), str(tmp_path / "lake")
    )
    assert collect_sorted_rows(summary_df, "mode", "batches", "row_count") == [
        ("all", 141, 147),
        ("latest", 1, 7),
    ]
    assert len(list(tmp_path.glob("lake/bronze/trade/batch_id=large/part-*"))) > 1


def test_failed_append_leaves_no_partial_batch(spark, tmp_path):
    bronze = BronzeStore(spark, str(tmp_path))
    df = make_df("bronze_exports", [export()])
    with pytest.raises(Exception, match="lost executor"):
        bronze.append(
            "trade", with_failing_task(df).withColumn("batch_id", F.lit("b1"))
        )
    assert bronze.scan("trade") is None
    bronze.append("trade", df)
    assert bronze.scan("trade").count() == 1


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(make_year_df((1, "a"))).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_temporary_table_cleanup_deletes_only_its_own_files():
    source_df = materialize(make_year_df((1, "a")))
    with materialized(source_df) as temp_df:
        assert collect_sorted_rows(temp_df) == [(1, "a")]
        files = [Path(urlparse(file).path) for file in temp_df.inputFiles()]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files) and collect_sorted_rows(
        source_df
    ) == [(1, "a")]


def test_iteration_materializer_keeps_only_latest_table():
    materializer = IterationMaterializer()
    first_df = materializer.advance(make_year_df((1, "a")))
    files = [Path(urlparse(file).path) for file in first_df.inputFiles()]
    assert (
        collect_sorted_rows(materializer.advance(first_df.union(first_df)))
        == [(1, "a")] * 2
    )
    assert files and not any(file.exists() for file in files)


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        scratch_root(cluster_session)
