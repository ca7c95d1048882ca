"""Directory utilities built on the Hadoop FileSystem API, so they work with any path Spark can read."""

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's immediate children, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM: this takes a few Py4J calls, whereas fetching each one takes thousands.
    jvm = spark._jvm
    child_paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    object_array = spark.sparkContext._gateway.new_array(
        jvm.java.lang.Object, len(child_paths)
    )
    jvm.java.lang.System.arraycopy(child_paths, 0, object_array, 0, len(child_paths))
    joined_paths = jvm.org.apache.commons.lang3.StringUtils.joinWith("\n", object_array)
    return [child.rpartition("/")[2] for child in joined_paths.split("\n") if child]


class ManagedFolder:
    """A new directory owned by this process. Only directories the process owns may be deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._file_system, self._location = _resolve_hadoop_path(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(path)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
