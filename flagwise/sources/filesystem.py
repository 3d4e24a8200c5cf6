"""File access outside of Spark's readers and writers, under the same addresses."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import SparkSession

# Hadoop's connectors and PyArrow name the same object stores differently.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "wasbs": "abfss", "wasb": "abfs"}


def arrow_address(uri: str) -> str:
    """``uri`` with its scheme as PyArrow spells it; plain paths and other schemes stay as they are."""
    scheme, sep, rest = uri.partition(":")
    return f"{ARROW_SCHEMES.get(scheme.lower(), scheme)}{sep}{rest}"


def open_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``uri``, and the path within it."""
    address = arrow_address(uri)
    if address.startswith("file:/") and not address.startswith("file://"):
        address = "file://" + address.removeprefix("file:")
    return fs.FileSystem.from_uri(address)


def hadoop_path(spark: SparkSession, path: str):
    """``path`` and its file system, as Spark itself would open them."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
