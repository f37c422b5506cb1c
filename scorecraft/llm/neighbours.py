"""Nearest vectors by inner product over randomly rotated one-bit codes.

Each vector is centred, embedded in a longer space by a random rotation and kept as its signs with
two correction scalars. Packed signs give an estimate of any inner product and a bound on its error;
only vectors whose bound reaches a query's best results so far are scored exactly. Every vector is
coded and every query meets every code, in blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorecraft.session import scratch_path
from scorecraft.sources.tables import read_table

NEAREST = 20
QUERY_STEP = 20
CODE_BITS = 512
"""Least number of signs kept for each vector; more bits tighten the error bound."""
DEVIATIONS = 2.0
"""Standard deviations that the error bound allows for."""
FIT_ROWS = 10_000
"""Most vectors that the centre of the codes is the mean of."""
VECTOR_BLOCK, QUERY_BLOCK = 50_000, 5_000
SCAN_ROWS, SCAN_QUERIES = 8192, 256


class OneBitCodes:
    """The rotation and centre that turn vectors into packed signs."""

    def __init__(self, centre: np.ndarray, seed: int = 3):
        size = len(centre)
        bits = -(-max(CODE_BITS, size) // 8) * 8
        rotation, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, size)))
        self.centre, self.rotation, self.bits = centre, rotation, bits

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Packed signs, the scale that turns sign sums into inner products, and the error per unit of query."""
        rest = vectors - self.centre
        turned = rest @ self.rotation.T
        length = np.sqrt((rest ** 2).sum(1))
        absolute = np.abs(turned).sum(1)
        some = absolute > 0
        scale = np.divide(length ** 2, absolute, out=np.zeros_like(length), where=some)
        # Cosine between a vector and its signs; what the signs miss is spread over the other directions.
        cosine = np.divide(absolute, length * np.sqrt(self.bits), out=np.ones_like(length), where=some)
        error = DEVIATIONS * length * np.sqrt(np.maximum(1 / cosine ** 2 - 1, 0) / (self.bits - 1))
        return np.packbits(turned > 0, axis=1), scale.astype(np.float32), error.astype(np.float32)


def search(codes: OneBitCodes, packed: np.ndarray, scale: np.ndarray, error: np.ndarray, vectors: np.ndarray,
           queries: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and exact scores, best first, of the ``wanted`` nearest vectors to each query.

    Equal scores are ordered by position. Missing results have position -1.
    """
    best = np.full((len(queries), wanted), -np.inf)
    place = np.full((len(queries), wanted), -1)
    turned = (queries @ codes.rotation.T).astype(np.float32)
    size, offset = np.sqrt((queries ** 2).sum(1)), queries @ codes.centre
    for a in range(0, len(vectors), SCAN_ROWS):
        part = slice(a, min(a + SCAN_ROWS, len(vectors)))
        signs = np.unpackbits(packed[part], axis=1)[:, :codes.bits].astype(np.float32) * 2 - 1
        signs *= scale[part, None]
        for b in range(0, len(queries), SCAN_QUERIES):
            q = slice(b, min(b + SCAN_QUERIES, len(queries)))
            guess = turned[q] @ signs.T + offset[q, None].astype(np.float32)
            slack = size[q, None].astype(np.float32) * error[part]
            if not np.isfinite(best[q, -1]).all():
                # No results to beat yet: those certain to be near set the first mark.
                k = min(wanted, guess.shape[1])
                low = np.partition(guess - slack, guess.shape[1] - k, axis=1)[:, -k]
                mark = np.maximum(best[q, -1], low if k == wanted else -np.inf)
            else:
                mark = best[q, -1]
            rows, found = np.nonzero(guess + slack >= mark[:, None])
            score = np.einsum("ij,ij->i", queries[b + rows], vectors[a + found])
            owners = np.concatenate([rows, np.repeat(np.arange(q.stop - b), wanted)])
            scores = np.concatenate([score, best[q].ravel()])
            places = np.concatenate([a + found, place[q].ravel()])
            order = np.lexsort((places, -scores, owners))
            rank = np.arange(len(order)) - np.searchsorted(owners[order], owners[order])
            top = order[rank < wanted]
            best[q], place[q] = scores[top].reshape(-1, wanted), places[top].reshape(-1, wanted)
    return place, best


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) without vectors that are null, zero or hold null or non-finite numbers.

    Rows that repeat an id count once, with the smallest of their vectors.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding"))
            .where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
            .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))


def nearest(vectors: DataFrame, wanted: int = NEAREST, query_step: int = QUERY_STEP) -> DataFrame:
    """The ``wanted`` nearest other vectors to every one whose id is divisible by ``query_step``.

    Only vectors of one length are compared with each other. Equal vectors are searched once and keep
    as many ids as a result can show, so large groups of copies cost no more than one vector.
    """
    spark = vectors.sparkSession
    path = scratch_path(spark, "vectors")
    usable(vectors).withColumn("key", F.xxhash64("embedding")).write.parquet(f"{path}/all")
    rows = spark.read.parquet(f"{path}/all")
    keep = wanted + 1  # a query may find itself
    (rows.withColumn("place", F.row_number().over(Window.partitionBy("key").orderBy("vec_id"))).where(F.col("place") <= keep)
     .groupBy("key").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"), F.min("embedding").alias("embedding"))
     .withColumn("size", F.size("embedding")).write.parquet(f"{path}/distinct"))
    distinct = spark.read.parquet(f"{path}/distinct")
    queries = rows.where(F.col("vec_id") % query_step == 0).select(F.col("vec_id").alias("query_id"), "key")
    asked = distinct.join(queries.select("key").distinct(), "key", "left_semi")
    result = None
    for size in sorted(r["size"] for r in distinct.select("size").distinct().collect()):
        found = _nearest_keys(distinct.where(F.col("size") == size), asked.where(F.col("size") == size), size, keep)
        result = found if result is None else result.unionByName(found)
    if result is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    first = lambda key: Window.partitionBy(key).orderBy(F.desc("score"), "vec_id")
    best = (result.select("key", "score", F.explode("ids").alias("vec_id"))
            .withColumn("place", F.row_number().over(first("key"))).where(F.col("place") <= keep)
            .groupBy("key").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("found")))
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, wanted)
    return (queries.join(best, "key").select("query_id", F.posexplode(others).alias("rank", "x"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "x.vec_id", "x.score"))


def _nearest_keys(distinct: DataFrame, asked: DataFrame, size: int, wanted: int) -> DataFrame:
    """(key, ids, score): for each asked vector the nearest distinct ones of every block."""
    sample = distinct.orderBy("key").limit(FIT_ROWS).select("embedding").toArrow()
    codes = OneBitCodes(_matrix(sample["embedding"], size).mean(0))
    vector_blocks = -(-distinct.count() // VECTOR_BLOCK)
    query_blocks = max(1, -(-asked.count() // QUERY_BLOCK))

    def encode(batches):
        for batch in batches:
            packed, scale, error = codes.encode(_matrix(pa.chunked_array([batch.column("embedding")]), size))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([p.tobytes() for p in packed], pa.binary()), pa.array(scale), pa.array(error)],
                [*batch.schema.names, "code", "scale", "error"])

    index = distinct.select("ids", "embedding", F.pmod("key", F.lit(vector_blocks)).alias("vectors")).mapInArrow(
        encode, "ids array<long>, embedding array<float>, vectors long, code binary, scale float, error float")
    # Each query block meets each vector block in a task of its own; both have a bounded size.
    index = index.withColumn("queries", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    wants = (asked.select("key", "embedding", F.pmod(F.xxhash64("key"), F.lit(query_blocks)).cast("int").alias("queries"))
             .withColumn("vectors", F.explode(F.expr(f"sequence(0L, {vector_blocks - 1}L)"))))

    def meet(block: pa.Table, questions: pa.Table) -> pa.Table:
        kinds = pa.schema([("key", pa.int64()), ("ids", pa.list_(pa.int64())), ("score", pa.float64())])
        if not block.num_rows or not questions.num_rows:
            return kinds.empty_table()
        firsts = np.array([i[0].as_py() for i in block["ids"]])
        block = block.take(np.argsort(firsts))
        packed = np.frombuffer(b"".join(block["code"].to_pylist()), dtype=np.uint8).reshape(block.num_rows, -1)
        place, score = search(codes, packed, block["scale"].to_numpy(), block["error"].to_numpy(),
                              _matrix(block["embedding"], size), _matrix(questions["embedding"], size), wanted)
        rows, _ = hits = np.nonzero(place >= 0)
        return pa.table([questions["key"].take(pa.array(rows)), block["ids"].take(pa.array(place[hits])), pa.array(score[hits])],
                        schema=kinds)

    return index.groupBy("vectors", "queries").cogroup(wants.groupBy("vectors", "queries")).applyInArrow(
        meet, "key long, ids array<long>, score double")


def search_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth vector id."""
    return nearest(read_table(spark, base, "embeddings"))
