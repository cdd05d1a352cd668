"""Apply array kernels to a column in slices of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

import stonetrade
from stonetrade.llm.kernels.arrays import slice_by_weight
from stonetrade.storage.files import Location
from stonetrade.storage.scratch import scratch_folder

# Small enough for a kernel's arrays to roughly fit in the CPU cache.
SLICE_BYTES = 1 << 19

_shipped_application_ids: set[str] = set()


def apply_kernel(
    spark: SparkSession,
    kernel: Callable[[pa.Array], pa.Array],
    source: Column,
    return_type: str,
    slice_size: int = SLICE_BYTES,
) -> Column:
    """Apply `kernel` as an Arrow UDF to a non-null binary or array column. Other columns stay in the JVM."""
    ship_package_to_executors(spark)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(kernel, iter_array_slices(batch, slice_size))
        # Python workers are reused across stages and would otherwise retain their peak memory allocation.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    # Marked nondeterministic only to stop the optimizer from copying the UDF into filters and evaluating it twice.
    return F.arrow_udf(apply, return_type).asNondeterministic()(source)


def iter_array_slices(
    values: pa.Array, slice_size: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `slice_size` bytes or list elements. Individual values are never split."""
    return (values[bounds] for bounds in _iter_slice_bounds(values, slice_size))


def iter_batch_slices(
    batches: Iterable[pa.RecordBatch], column: str, slice_size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of each batch, using the boundaries that `iter_array_slices` would choose for `column`."""
    return (
        batch[bounds]
        for batch in batches
        for bounds in _iter_slice_bounds(batch[column], slice_size)
    )


def ship_package_to_executors(spark: SparkSession) -> None:
    """Make this package importable on executors, unless it runs from an archive submitted with the job."""
    package_dir = Path(stonetrade.__file__).parent
    application_id = spark.sparkContext.applicationId
    if application_id in _shipped_application_ids or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    zip_location = (
        Location(spark, scratch_folder(spark)) / f"{package_dir.name}-for-tasks.zip"
    )
    zip_location.create_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_location.path)
    _shipped_application_ids.add(application_id)


def _iter_slice_bounds(values: pa.Array, slice_size: int) -> Iterator[slice]:
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    # Add a fixed per-row overhead, since even an empty value produces an output row.
    return slice_by_weight(lengths.to_numpy() + 64, slice_size)
