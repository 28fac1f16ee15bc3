"""Utilities for Hadoop-compatible file systems and for scratch space shared by all executors."""

import tempfile
import uuid
from contextlib import closing
from functools import cache
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

VERIFIED_MARKER = "_VERIFIED"

# For tables that consist mostly of ids, which compress poorly with Spark's default codec.
COMPACT_CODEC = "zstd"


class UnverifiedTableError(RuntimeError):
    """Raised when a rewritten table has not passed verification against its source."""


class FileEntry(NamedTuple):
    """A file or folder."""

    name: str
    path: str
    size: int


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file. This is atomic, even on object stores."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, True).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small file. The write is not atomic, so an interruption can leave it incomplete."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, or return an empty string if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def read_first_line(spark: SparkSession, path: str, max_bytes: int) -> bytes:
    """Read a file's bytes up to the first line feed. Raise if this requires reading more than ``max_bytes``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    buffer = b""
    with closing(fs.open(hadoop_path)) as stream:
        while b"\n" not in buffer and (chunk := stream.readNBytes(256)):
            buffer += chunk
            if len(buffer) > max_bytes:
                raise ValueError(
                    f"The first line of {path} is longer than {max_bytes} bytes."
                )
    return buffer.partition(b"\n")[0]


def total_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def require_disjoint_paths(spark: SparkSession, source: str, destination: str) -> None:
    """Raise if the two paths are the same or one is nested inside the other."""
    resolved = (_get_fs_and_path(spark, path) for path in (source, destination))
    source_uri, destination_uri = (
        fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"
        for fs, hadoop_path in resolved
    )
    if source_uri.startswith(destination_uri) or destination_uri.startswith(source_uri):
        raise ValueError(f"The destination {destination} overlaps the source {source}.")


def verify_row_count(
    spark: SparkSession, path: str, written_count: int, source_count: int
) -> None:
    """Mark a rewritten table as verified, or raise if the written and source row counts differ."""
    if written_count != source_count:
        raise UnverifiedTableError(
            f"{path} accounts for {written_count} rows, but its source had {source_count}."
        )
    touch(spark, f"{path}/{VERIFIED_MARKER}")


def list_entries(spark: SparkSession, path: str) -> list[FileEntry]:
    """List a folder's non-hidden entries, sorted by name. If ``path`` is a file, list only that file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    children = (
        (status.getPath(), status.getLen()) for status in fs.listStatus(hadoop_path)
    )
    entries = (
        FileEntry(child.getName(), child.toString(), size) for child, size in children
    )
    return sorted(entry for entry in entries if not entry.name.startswith(("_", ".")))


@cache
def _local_scratch_root() -> str:
    return f"file:{tempfile.mkdtemp(prefix='cartlake-')}"


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return _local_scratch_root()


class ManagedFolder:
    """A uniquely named folder created by the library. These are the only folders the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._system, self._location = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._location)

    def discard(self) -> None:
        self._system.delete(self._location, True)


class Scratch(ManagedFolder):
    """A new folder under ``spark.checkpoint.dir`` that lasts until it is discarded or the application ends."""

    def __init__(self, spark: SparkSession, label: str, compression: str | None = None):
        super().__init__(spark, _scratch_root(spark), label)
        self.compression = compression
        self._system.deleteOnExit(self._location)

    def hold(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a new Parquet table in this folder and return a DataFrame that reads from it."""
        return overwrite(df, f"{self.path}/rows-{uuid.uuid4().hex}", self.compression)

    def discard(self) -> None:
        self._system.cancelDeleteOnExit(self._location)
        super().discard()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.discard()


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise the path of a new scratch folder."""
    return output or Scratch(spark, "job").path


def overwrite(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and return a DataFrame that reads from it."""
    df.write.parquet(path, mode="overwrite", compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to scratch space and read it back, so it is computed only once.

    The result has no lineage, survives executor loss, and has accurate size statistics that
    Spark uses to decide whether to broadcast it.
    """
    return Scratch(df.sparkSession, label).hold(df)
