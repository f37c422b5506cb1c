"""Reading the input tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, base: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name``, one file or a folder of files, as a stream; new files are read as they land.

    A batch takes all files that wait, unless ``files_per_trigger`` bounds it. Jobs compare every batch with
    what earlier ones left, so a backlog taken file by file costs the square of its files.
    """
    path = f"{base.rstrip('/')}/{name}.parquet"
    stream = spark.readStream.schema(read_table(spark, base, name).schema)
    if files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", files_per_trigger)
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory():
        return stream.parquet(path)
    return stream.option("pathGlobFilter", f"{name}.parquet").parquet(base.rstrip("/"))
