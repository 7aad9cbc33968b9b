"""Directory operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """The sorted names of the entries of ``folder``; none if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch the listing from the JVM as a single string, since a streaming table gains a directory with every batch.
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = (
        _get_jvm_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\n")
    )
    return sorted(path.rpartition("/")[2] for path in listing.splitlines())


def mounted_path(spark: SparkSession, folder: str) -> str | None:
    """Return the local file system path of ``folder``, or ``None`` if it is in remote storage such as HDFS."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def create(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` if the path does not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not already exist."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot rename {source} to {target}")


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete ``folder``. Use only for directories that the caller created earlier in this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)
