"""File system helpers built on the Hadoop FileSystem API, so they support any path Spark can read."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from marketloom.errors import OutputConflictError

SUCCESS_MARKER = "_SUCCESS"
# Matches complete or partial Spark output: part files, partition directories, markers and hidden files.
_SPARK_OUTPUT_GLOB = "{part-*,*=*,_*,.*}"


def get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` contains the success marker of a completed Spark write."""
    return exists(spark, f"{directory}/{SUCCESS_MARKER}")


def require_replaceable(spark: SparkSession, directory: str) -> None:
    """Raise if ``directory`` contains anything but Spark output, so a wrong path cannot overwrite unrelated files."""
    fs, hadoop_path = get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return
    if len(fs.listStatus(hadoop_path)) > len(
        fs.globStatus(hadoop_path.suffix(f"/{_SPARK_OUTPUT_GLOB}")) or ()
    ):
        raise OutputConflictError(
            f"{directory} holds files that no Spark job wrote, so it is not replaced"
        )


def list_names_descending(spark: SparkSession, directory: str) -> Iterator[str]:
    """Lazily yield the names directly under ``directory`` in descending order, or nothing if it does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, directory)
    # Unlike listStatus, globStatus returns sorted results.
    return (
        status.getPath().getName()
        for status in reversed(fs.globStatus(hadoop_path.suffix("/*")))
    )


def fingerprint(spark: SparkSession, paths: Iterable[str]) -> str:
    """Hash the path, size and modification time of all files at or under ``paths``, without reading their contents."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return str(
        files_df.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]
    )


def read_control_file(spark: SparkSession, path: str) -> str | None:
    """Read a small control file as text, or return ``None`` if it does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_control_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small control file."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
