"""Helpers built on the Hadoop FileSystem API, so paths resolve the same way as in ``spark.read``."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

# Options for Spark writers. On local disk, Hadoop writes a checksum file next to every file and, without its native
# library, spawns a process for each one. Parquet has its own checksums, so these files are skipped.
WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the filesystem scheme."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """List the entry names in a folder. Intended for small listings, such as one entry per date or batch."""
    fs, hadoop_path = _locate(spark, path)
    return (
        [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def iter_subfolder_names(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield subfolder names from a folder of any size. HDFS and object stores paginate the listing lazily."""
    fs, hadoop_path = _locate(spark, path)
    entries = fs.listStatusIterator(hadoop_path) if fs.exists(hadoop_path) else None
    while entries is not None and entries.hasNext():
        if (entry := entries.next()).isDirectory():
            yield entry.getPath().getName()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
    fs, target_path = _locate(spark, path)
    _, temp_path = _locate(
        spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    )
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        fs.delete(temp_path, False)
        raise FileExistsError(f"Could not create {path}.")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _locate(spark, path)
    fs.create(hadoop_path, False).close()


def _make_new_folder(spark: SparkSession, path: str):
    fs, hadoop_path = _locate(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    return fs, hadoop_path


def make_application_folder(spark: SparkSession, parent: str) -> str:
    """Create a unique folder under ``parent`` that is deleted on application exit, and return its path."""
    path = qualify_path(spark, f"{parent}/feedloom-{uuid.uuid4().hex}")
    fs, hadoop_path = _make_new_folder(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Only use this on uniquely named folders created by the current run."""
    fs, hadoop_path = _locate(spark, path)
    fs.delete(hadoop_path, True)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary folder under ``parent`` and delete it when the block exits."""
    path = f"{parent}/job-{uuid.uuid4().hex}"
    _make_new_folder(spark, path)
    try:
        yield path
    finally:
        remove(spark, path)
