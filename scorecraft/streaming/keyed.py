"""A table keyed by an id, kept in hash buckets of which a micro-batch rewrites only those it touches.

Every bucket has versions, one per batch that touched it, and its latest one counts. A batch that runs
again after a failure writes the same versions again, so a restart changes nothing. Plain Parquet files
and folders are all it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.streaming.requests import BATCH_COL, earlier_batches, path_exists

BUCKET_COL = "bucket"
BUCKETS = 64


def bucket_of(key: str, buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _latest(versions: DataFrame) -> DataFrame:
    """Rows of the latest version of each bucket. Both columns name folders, so no others are read."""
    latest = versions.groupBy(BUCKET_COL).agg(F.max(BATCH_COL).alias(BATCH_COL))  # one row per bucket
    return versions.join(F.broadcast(latest), [BUCKET_COL, BATCH_COL], "left_semi").drop(BATCH_COL)


def with_stored(batch: DataFrame, table: str, batch_id: int, key: str, buckets: int = BUCKETS) -> DataFrame:
    """``batch`` and all rows that earlier batches stored in the buckets it touches."""
    versions = earlier_batches(batch.sparkSession, table, batch_id)
    if versions is None:
        return batch
    touched = batch.select(bucket_of(key, buckets).alias(BUCKET_COL)).distinct()
    stored = _latest(versions.join(F.broadcast(touched), BUCKET_COL, "left_semi"))
    return batch.unionByName(stored.drop(BUCKET_COL))


def replace_buckets(rows: DataFrame, table: str, batch_id: int, key: str, buckets: int = BUCKETS) -> DataFrame:
    """Store ``rows`` as the new content of the buckets they fall in; returns them as stored."""
    path = f"{table}/{BATCH_COL}={batch_id}"
    (rows.withColumn(BUCKET_COL, bucket_of(key, buckets)).repartition(BUCKET_COL)
     .write.mode("overwrite").partitionBy(BUCKET_COL).parquet(path))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_keyed(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The current rows of ``table``; none before its first batch."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    return _latest(spark.read.schema(f"{schema}, {BATCH_COL} long, {BUCKET_COL} int").parquet(table)).drop(BUCKET_COL)
