"""Helpers built on the Hadoop FileSystem API, so they work with any path that Spark can read."""

from collections.abc import Iterator, Sequence
from contextlib import closing

from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, since a catalog would resolve a relative one elsewhere."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def filter_existing_paths(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Return the paths that exist, without duplicates."""
    resolved = {path: _get_filesystem_and_path(spark, path) for path in paths}
    return [
        path for path, (fs, hadoop_path) in resolved.items() if fs.exists(hadoop_path)
    ]


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether a directory exists and contains anything that Spark would read."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return False
    return any(
        _is_data_file(status.getPath().getName())
        for status in fs.listStatus(hadoop_path)
    )


def list_partition_values(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> list[list[str]]:
    """Return the values in each `column=value` partition path, without listing its files."""
    fs, pattern = _get_filesystem_and_path(
        spark, "/".join([path, *(f"{name}=*" for name in columns)])
    )
    partitions = (
        status.getPath().toString() for status in fs.globStatus(pattern) or []
    )
    return [
        [segment.split("=")[1] for segment in partition.split("/")[-len(columns) :]]
        for partition in partitions
    ]


def iter_file_sizes(spark: SparkSession, path: str) -> Iterator[int]:
    """Lazily yield the size in bytes of each data file at or below a path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        files = fs.listFiles(hadoop_path, True)
        while files.hasNext():
            if _is_data_file((file := files.next()).getPath().getName()):
                yield file.getLen()


def read_number(spark: SparkSession, path: str) -> int | None:
    """Read the integer written by `write_number`, or None if the file is missing or truncated."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path) or fs.getFileStatus(hadoop_path).getLen() < 8:
        return None
    with closing(fs.open(hadoop_path)) as file:
        return file.readLong()


def write_number(spark: SparkSession, path: str, number: int) -> None:
    """Write a 64-bit integer to a file, overwriting any existing contents."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as file:
        file.writeLong(number)


def _is_data_file(name: str) -> bool:
    return not name.startswith(("_", "."))


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
