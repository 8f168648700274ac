"""Hadoop file system operations that DataFrame readers and writers don't provide."""

import uuid
from contextlib import closing
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import SparkSession

# Maps the Hadoop URI schemes that Arrow supports to their Arrow equivalents.
_ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob_status(spark: SparkSession, pattern: str) -> list:
    fs, hadoop_path = locate(spark, pattern)
    return list(fs.globStatus(hadoop_path) or [])


def exists(spark: SparkSession, pattern: str) -> bool:
    return bool(_glob_status(spark, pattern))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = locate(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, as it appears in Spark's file listings."""
    fs, hadoop_path = locate(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return f"{uri.getScheme()}://{uri.getRawAuthority() or ''}{uri.getRawPath()}"


def task_uri(spark: SparkSession, path: str) -> str | None:
    """Return the URI that tasks can use to open ``path`` with Arrow. The path need not exist yet.

    Supports mounted disks, HDFS, the common object stores and Hadoop mount tables over them. Returns None if Arrow
    lacks the client library or the credentials to access the same location as Spark.
    """
    fs, hadoop_path = locate(spark, path)
    ancestor = fs.makeQualified(hadoop_path)
    suffix = ""
    while not fs.exists(ancestor):
        ancestor, suffix = ancestor.getParent(), f"/{ancestor.getName()}{suffix}"
    resolved = fs.resolvePath(ancestor).toUri()
    if resolved.getScheme() not in _ARROW_SCHEMES:
        return None
    uri = f"{_ARROW_SCHEMES[resolved.getScheme()]}://{resolved.getRawAuthority() or ''}{quote(resolved.getPath())}"
    try:
        arrow_fs, root = pyarrow.fs.FileSystem.from_uri(uri)
        is_accessible = (
            arrow_fs.get_file_info(root).type != pyarrow.fs.FileType.NotFound
        )
    except (OSError, pa.ArrowException):
        return None
    return uri.removesuffix("/") + quote(suffix) if is_accessible else None


def names_matching(spark: SparkSession, pattern: str) -> list[str]:
    return sorted(status.getPath().getName() for status in _glob_status(spark, pattern))


def last_name_matching(spark: SparkSession, pattern: str) -> str | None:
    """Return the last matching name in sort order, without fetching the others from the JVM."""
    fs, hadoop_path = locate(spark, pattern)
    sorted_statuses = fs.globStatus(hadoop_path)
    return sorted_statuses[-1].getPath().getName() if sorted_statuses else None


def fingerprint(spark: SparkSession, pattern: str) -> str:
    """Return a fingerprint that changes when files under the path are added, resized or rewritten."""
    fs, _ = locate(spark, pattern)
    signatures = []
    for status in _glob_status(spark, pattern):
        summary = fs.getContentSummary(status.getPath())
        signatures.append(
            f"{summary.getFileCount()}:{summary.getLength()}:{status.getModificationTime()}"
        )
    return ",".join(signatures)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. An existing file is never overwritten."""
    fs, hadoop_path = locate(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)
