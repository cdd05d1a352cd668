"""File operations that Spark's reader and writer lack, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class Location:
    """A file or directory, identified by a local path or a URI such as `hdfs://...`."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def size_and_time(self) -> tuple[int, int]:
        """Return the file's size in bytes and its modification time in epoch milliseconds."""
        status = self._file_system.getFileStatus(self._hadoop_path)
        return status.getLen(), status.getModificationTime()

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names starting with `prefix`, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        entry_names = (
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._hadoop_path)
        )
        return sorted(name for name in entry_names if name.startswith(prefix))

    def numbers_after(self, prefix: str) -> list[int]:
        """Return the numeric suffixes of entries named `<prefix><number>`, in ascending order."""
        suffixes = (name.removeprefix(prefix) for name in self.names(prefix))
        return sorted(int(suffix) for suffix in suffixes if suffix.isdecimal())

    def read_parquet(
        self, schema: StructType | str, partition_dirs: Sequence[str]
    ) -> DataFrame:
        """Read the given partition directories of this table. Return an empty DataFrame if none are given."""
        reader = self._spark.read.schema(schema)
        if partition_dirs:
            reader = reader.option("basePath", self.path)
        return reader.parquet(
            *(f"{self.path}/{partition_dir}" for partition_dir in partition_dirs)
        )

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, write: Callable[[str], None]) -> None:
        """Call `write` on a staging path, then rename it to this path so readers never see partial output."""
        staging = Location(self._spark, f"{self.path}.draft-{uuid.uuid4().hex}")
        write(staging.path)
        staging.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Move this file or directory within the same file system. Never overwrite an existing target."""
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"could not create {target.path}")

    def unlink(self) -> None:
        """Delete a single file or empty directory."""
        self._file_system.delete(self._hadoop_path, False)

    def create_text(self, text: str) -> None:
        """Atomically create a small text file."""
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Atomically create a small file."""

        def write(path: str) -> None:
            stream = self._file_system.create(
                Location(self._spark, path)._hadoop_path, False
            )
            try:
                stream.write(content)
            finally:
                stream.close()

        self.create(write)


class TemporaryFolder(Location):
    """A new directory under `parent` that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/stonetrade-{uuid.uuid4().hex}")
        if self.exists() or not self._file_system.mkdirs(self._hadoop_path):
            raise OSError(f"could not create a new folder at {self.path}")
        self._file_system.deleteOnExit(self._hadoop_path)

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)
        self._file_system.cancelDeleteOnExit(self._hadoop_path)
