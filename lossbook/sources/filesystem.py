"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the path as an absolute, percent-encoded URI including its scheme."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder created by the running job."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.delete(hadoop_path, True):
        raise OSError(f"{path} could not be removed.")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file, failing if it exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
