"""Reading the landed tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class MissingInputError(FileNotFoundError):
    """An input table or file that a job needs does not exist."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; fails early naming the path when absent."""
    path = table_path(data_dir, name)
    if not _exists(spark, path):
        raise MissingInputError(f"missing input table {name!r}: {path}")
    return spark.read.parquet(path)


def stream_table(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int = 1) -> DataFrame:
    """Stream the files of a Parquet table, be it one file or a folder of part files.

    The path is given as a pattern that fits only itself: Spark takes a plain
    path for a folder and would refuse a single file.
    """
    path = path.rstrip("/")
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(f"{path[:-1]}[{path[-1]}]"))


def require_columns(df: DataFrame, table: str, required: list[str]) -> None:
    """Fail naming the table and the absent columns (exact, case-sensitive names)."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"table {table!r} lacks required columns {missing}; found {df.columns}")


def table_version(spark: SparkSession, data_dir: str, name: str) -> tuple:
    """(path, modification time, length) of a table, to tell whether derived results are current."""
    path = table_path(data_dir, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(hpath)
    status = fs.getFileStatus(hpath)
    return path, int(status.getModificationTime()), int(summary.getLength())
