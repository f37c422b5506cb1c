"""WARC archives of web pages and a fixity audit between replicas.

Each replica's records are hashed, and the hashes of ordered offset ranges are hashed again, level by
level, into one tree per archive. Replicas whose roots agree are equal. Elsewhere only the branches that
differ are followed down to the damaged records, so the records of sound ranges are never compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorecraft.session import scratch_path

LEAF_BYTES = 1 << 18
"""Bytes of an archive under one lowest branch."""
BRANCHES = 16
RECORDS_PER_ARCHIVE = 2_000


def warc_record(record_id: Column, url: Column, body: Column) -> Column:
    """A WARC 1.0 resource record as bytes; a null address or body is an empty one."""
    body = F.coalesce(body, F.lit("")).cast("binary")
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.coalesce(record_id.cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(head.cast("binary"), body, F.lit("\r\n\r\n").cast("binary"))


def archive_pages(pages: DataFrame) -> DataFrame:
    """(archive, offset, page_id, record): every page as a record at its place in an archive.

    Pages are dealt over archives by their content's hash and lie there in order of page_id, so no
    host or repeated page fills an archive alone. Repeated rows become repeated records.
    """
    n = max(1, -(-pages.count() // RECORDS_PER_ARCHIVE))
    rows = pages.select("page_id", warc_record(F.col("page_id"), F.col("url"), F.col("html")).alias("record"))
    rows = rows.withColumn("archive", F.pmod(F.xxhash64("page_id", "record"), F.lit(n)))
    before = Window.partitionBy("archive").orderBy("page_id", "record").rowsBetween(Window.unboundedPreceding, -1)
    return rows.select("archive", F.coalesce(F.sum(F.octet_length("record")).over(before), F.lit(0)).alias("offset"), "page_id", "record")


def hash_tree(records: DataFrame, path: str) -> list[DataFrame]:
    """Levels (archive, node, hash) of a replica's trees under ``path``, from the records up to the roots.

    A node of a level covers BRANCHES nodes of the one below, and a lowest range LEAF_BYTES of offsets.
    """
    spark = records.sparkSession
    digest = F.sha2(F.coalesce("record", F.lit("").cast("binary")), 256)
    (records.select("archive", F.col("offset").alias("node"), digest.alias("hash")).write.parquet(f"{path}/0"))
    levels = [spark.read.parquet(f"{path}/0")]
    width = LEAF_BYTES
    while True:
        below = levels[-1]
        children = F.array_sort(F.collect_list(F.struct("node", "hash")))
        joined = F.array_join(F.transform(children, lambda c: F.concat_ws(":", c["node"], c["hash"])), ",")
        (below.groupBy("archive", F.floor(F.col("node") / width).alias("up")).agg(F.sha2(joined, 256).alias("hash"))
         .withColumnRenamed("up", "node").write.parquet(f"{path}/{len(levels)}"))
        levels.append(spark.read.parquet(f"{path}/{len(levels)}"))
        if not levels[-1].agg(F.max("node")).first()[0]:
            return levels
        width = BRANCHES


def _damage(leaves: DataFrame) -> DataFrame:
    """Findings among the records (archive, node, hash, side) of differing ranges; side 0 is the first replica.

    A lost or longer record moves all later ones, so records are matched by hash before offsets count. Of
    the others, two at one offset, or in one place between matched records, are one changed record.
    """
    copy = F.row_number().over(Window.partitionBy("archive", "side", "hash").orderBy("node"))
    paired = F.count("*").over(Window.partitionBy("archive", "hash", "copy")) == 2
    so_far = Window.partitionBy("archive", "side").orderBy("node")
    rest = (leaves.withColumn("copy", copy).withColumn("paired", paired)
            .withColumn("gap", F.sum(F.col("paired").cast("int")).over(so_far)).where("not paired")
            .withColumn("same", F.size(F.collect_set("side").over(Window.partitionBy("archive", "node"))) == 2))
    turn = F.row_number().over(Window.partitionBy("archive", "side", "same", "gap").orderBy("node"))
    place = F.when(F.col("same"), F.struct(F.col("node").alias("at"), F.lit(0).alias("turn"))).otherwise(
        F.struct(F.col("gap").alias("at"), F.col("turn")))
    offset = lambda side: F.min(F.when(F.col("side") == side, F.col("node")))
    found = rest.withColumn("turn", turn).groupBy("archive", "same", place.alias("place")).agg(offset(0).alias("a"), offset(1).alias("b"))
    finding = F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "added").otherwise("changed")
    return found.select("archive", F.coalesce("a", "b").alias("offset"), finding.alias("finding"))


def audit_replicas(first: DataFrame, second: DataFrame) -> DataFrame:
    """(archive, offset, finding) of every record that differs between two replicas.

    Both have columns archive, offset and record. ``finding`` is changed, missing (from the second) or
    added (to it), at the first replica's offset unless it was added. Records that only moved are sound, so
    a lost one is one finding. A null record counts as empty. A row that one replica repeats is a record
    added or missing. Equal replicas give no rows, as do two empty ones.
    """
    root = scratch_path(first.sparkSession, "fixity")
    ours, theirs = hash_tree(first, f"{root}/first"), hash_tree(second, f"{root}/second")
    while len(ours) != len(theirs):  # a lost end can make one tree lower; its root then moves up alone
        low = min(ours, theirs, key=len)
        low.append(low[-1])
    suspects = None
    for level in range(len(ours) - 1, -1, -1):
        width = LEAF_BYTES if level == 0 else BRANCHES
        sides = [ours[level], theirs[level]]
        if suspects is not None:
            above = suspects.select("archive", F.col("node").alias("up"))
            sides = [s.withColumn("up", F.floor(F.col("node") / width)).join(above, ["archive", "up"], "left_semi") for s in sides]
        if level == 0:
            break
        a, b = (s.groupBy("archive", "node").agg(F.array_sort(F.collect_list("hash")).alias(n)) for s, n in zip(sides, ("a", "b")))
        suspects = a.join(b, ["archive", "node"], "full").where(~F.col("a").eqNullSafe(F.col("b")))
    ours_left, theirs_left = (s.select("archive", "node", "hash", F.lit(i).alias("side")) for i, s in enumerate(sides))
    return _damage(ours_left.unionByName(theirs_left))
