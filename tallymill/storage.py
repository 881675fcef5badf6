"""Helpers for Hadoop file system paths and the shared staging directory."""

import posixpath
import tempfile
import uuid
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
# Writer option required by ``has_success_marker``. Some clusters disable the _SUCCESS marker.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}


def join_path(folder: str, *segments: str) -> str:
    """Append path segments to ``folder``, which may have a URI scheme or trailing slash."""
    return posixpath.join(str(folder), *segments)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors.

    Uses the cluster's ``spark.checkpoint.dir``. Falls back to a temporary directory only in local
    mode, when no checkpoint directory is configured.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallymill-"))
    return sc.getCheckpointDir()


def generate_run_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return join_path(get_shared_dir(spark), "tallymill", f"{label}-{uuid.uuid4().hex}")


def has_success_marker(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the ``_SUCCESS`` marker of a completed Spark write."""
    fs, marker_path = _get_fs_and_path(spark, join_path(folder, "_SUCCESS"))
    return fs.exists(marker_path)


def make_dirs(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    fs, source_path = _get_fs_and_path(spark, source)
    if exists(spark, target) or not fs.rename(
        source_path, _get_fs_and_path(spark, target)[1]
    ):
        raise OSError(f"{source} could not be renamed to {target}")


def get_dir_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or ``[]`` if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves ``path`` to."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def validate_no_input_overwrite(output_path: str, df: DataFrame) -> None:
    """Raise ``ValueError`` if overwriting ``output_path`` would delete input files of ``df``."""
    prefix = _normalize_uri(get_qualified_uri(df.sparkSession, output_path))
    if any(_normalize_uri(file).startswith(prefix) for file in df.inputFiles()):
        raise ValueError(
            f"{output_path} cannot be replaced by rows that are read from it"
        )


def _normalize_uri(uri: str) -> str:
    parts = urlparse(uri)
    return f"{parts.scheme}://{parts.netloc}{unquote(parts.path).rstrip('/')}/"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
