"""Near-duplicate texts by an exact Jaccard join on word shingles.

Texts with equal shingle sets are one text from the start. Of the others, only those most of whose
shingles recur elsewhere can have a partner. These meet in groups that bring every possible pair
together, and each group is searched for sets with the required number of common shingles: short
inverted lists are merged, long ones are probed for the candidates that remain (DivideSkip).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorecraft.llm import textarrays as ta
from scorecraft.llm.components import connected_components
from scorecraft.llm.idfilter import with_ids
from scorecraft.session import scratch_path
from scorecraft.sources.tables import read_table

WORDS = 5
PERCENT = 75
"""Least similarity: common shingles in percent of all shingles of two texts."""
BUCKET_SHINGLES = 1_000_000
"""Shingles compared at a time when looking for recurring ones."""
GROUP_SHINGLES = 1_000_000
"""Shingles of the sets that are searched at a time; larger groups are split."""
MERGED = 1_000_000
"""List entries merged at a time."""
LONG_LISTS = 0.05
"""Weight of list length when the lists to probe are chosen."""


def shingle_sets(texts: ta.Texts, width: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(document, shingle) of a slice, distinct and sorted; short texts have one shingle, empty ones none."""
    words = ta.words_of(texts)
    hashes = ta.span_hashes(ta.prefix_sums(ta.lower_ascii(texts.data)), words.starts, words.ends)
    n_words = np.bincount(words.doc, minlength=len(texts.starts))
    shingles = ta.window_hashes(hashes, width)
    whole = words.doc[:len(shingles)] == words.doc[width - 1:] if len(shingles) else np.zeros(0, bool)
    docs, keys = [words.doc[:len(shingles)][whole]], [shingles[whole]]
    first = np.cumsum(n_words) - n_words
    for k in range(1, width):
        short = np.flatnonzero(n_words == k)
        if len(short):
            code = np.full(len(short), k, dtype=np.uint64)
            for j in range(k):
                code = ta.mix(code + hashes[first[short] + j])
            docs.append(short)
            keys.append(code)
    docs, keys = np.concatenate(docs), np.concatenate(keys)
    order = np.argsort(keys)
    few = np.uint16 if len(texts.starts) < 65536 else np.int64
    order = order[np.argsort(docs[order].astype(few), kind="stable")]
    docs, keys = docs[order], keys[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (docs[1:] != docs[:-1]) | (keys[1:] != keys[:-1])
    return docs[new], keys[new]


def _digests(docs: np.ndarray, keys: np.ndarray, n_docs: int) -> tuple[np.ndarray, np.ndarray]:
    """Size of each document's set and a hash of all of it."""
    size = np.bincount(docs, minlength=n_docs)
    sums = np.zeros(len(keys) + 1, dtype=np.uint64)
    np.cumsum(ta.mix(keys + np.uint64(77)), out=sums[1:])
    ends = np.cumsum(size)
    return size, ta.mix(sums[ends] - sums[ends - size] + size.astype(np.uint64)).view(np.int64)


def set_digests(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and a digest equal for equal sets; null for an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_digests(*shingle_sets(s), len(s.starts)) for s in ta.slices(batch.column(1))]
            size, digest = (np.concatenate(c) for c in zip(*parts)) if parts else (np.zeros(0, int),) * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size.astype(np.int64)), pa.array(digest.astype(np.int64), mask=size == 0)],
                ["doc_id", "n_shingles", "digest"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, digest long")


def _dealt_shingles(docs: DataFrame, buckets: int) -> DataFrame:
    """The half of each set with the smallest hashes, as packed (keys, digest) for each bucket of hashes."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            for s in ta.slices(batch.column(0)):
                owner, keys = shingle_sets(s)
                size, digest = _digests(owner, keys, len(s.starts))
                half = np.arange(len(owner)) - (np.cumsum(size) - size)[owner] < compared(size)[owner]
                held.append((keys[half], digest[owner[half]]))
                if sum(len(h[0]) for h in held) >= BUCKET_SHINGLES:
                    yield _spread(held, buckets)
                    held = []
        if held:
            yield _spread(held, buckets)

    return docs.select("text").mapInArrow(spread, "bucket long, keys binary, digest binary")


def shared_counts(docs: DataFrame, buckets: int) -> DataFrame:
    """(digest, n): how many of a set's compared shingles other sets have too, if any."""

    def count(table: pa.Table) -> pa.Table:
        keys, digest = ta.gathered(table["keys"], np.uint32), ta.gathered(table["digest"], np.int64)
        shared, _ = _least_sharer(keys, digest)
        (digest, _), _ = _sorted_runs(digest[shared], keys[shared])
        (digest,), n = _sorted_runs(digest)
        return pa.Table.from_batches([ta.deal((digest.view(np.uint64) % np.uint64(buckets)).astype(np.int64), {"digest": digest, "n": n.astype(np.uint32)})])

    def add_up(table: pa.Table) -> pa.Table:
        digest, n = ta.gathered(table["digest"], np.int64), ta.gathered(table["n"], np.uint32)
        found, at = np.unique(digest, return_inverse=True)
        return pa.table({"digest": found, "n": np.bincount(at, n, minlength=len(found)).astype(np.int64)})

    return (_dealt_shingles(docs, buckets).groupBy("bucket").applyInArrow(count, "bucket long, digest binary, n binary")
            .groupBy("bucket").applyInArrow(add_up, "digest long, n long"))


def recurring(docs: DataFrame, buckets: int) -> DataFrame:
    """Where each set's shingles recur: rows (digest, hub, n) to add up.

    A shingle that several sets have among their compared ones is counted for each of them under its hub,
    the least digest among them.
    """

    def compare(table: pa.Table) -> pa.Table:
        keys, digest = ta.gathered(table["keys"], np.uint32), ta.gathered(table["digest"], np.int64)
        shared, hub = _least_sharer(keys, digest)
        (digest, _, hub), _ = _sorted_runs(digest[shared], keys[shared], hub[shared])
        (digest, hub), n = _sorted_runs(digest, hub)
        return pa.table({"digest": digest, "hub": hub, "n": n.astype(np.int64)})

    return _dealt_shingles(docs, buckets).groupBy("bucket").applyInArrow(compare, "digest long, hub long, n long")


def spare(size):
    """Most shingles of a set of this size that a linked set can lack."""
    return size * (100 - PERCENT) // 100


def compared(size):
    return (size + 1) // 2 + 1


MINOR_HUBS = 0.1
"""Share of a set's size up to which its shingles with the rarest hubs are left out.

Linked sets have a quarter of the smaller one in common among their compared shingles, all with the same
hubs. Each set leaves out a tenth of its size at most, so they still meet at some hub.
"""


def _spread(held: list[tuple[np.ndarray, ...]], buckets: int) -> pa.RecordBatch:
    keys, digest = (np.concatenate(c) for c in zip(*held))
    # Bits from the middle: the highest are small for all compared shingles, the lowest chose the bucket.
    short = ((keys >> np.uint64(24)) & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    return ta.deal((keys % np.uint64(buckets)).astype(np.int64), {"keys": short, "digest": digest})


def _sorted_runs(*columns: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Different rows, in order, and how often each occurs."""
    order = np.lexsort(columns[::-1])
    columns = [c[order] for c in columns]
    new = np.ones(len(order), dtype=bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return [c[new] for c in columns], np.diff(np.append(np.flatnonzero(new), len(order)))


def _least_sharer(keys: np.ndarray, digest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per entry, whether another digest has its key too, and the least digest that has it."""
    if not len(keys):
        return np.zeros(0, bool), digest
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.concatenate([[True], keys[order][1:] != keys[order][:-1]]))
    low, high = np.minimum.reduceat(digest[order], starts), np.maximum.reduceat(digest[order], starts)
    runs = np.diff(np.append(starts, len(keys)))
    shared, least = np.empty(len(keys), bool), np.empty(len(keys), np.int64)
    shared[order], least[order] = np.repeat(low != high, runs), np.repeat(low, runs)
    return shared, least


class SetIndex:
    """Inverted lists over a block of shingle sets."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        owners = np.repeat(np.arange(len(sets)), self.sizes)
        keys = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
        order = np.argsort(keys, kind="stable")
        self.owners = owners[order]
        self.keys, self.starts = np.unique(keys[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(keys))

    def linked(self, query: np.ndarray) -> np.ndarray:
        """Positions of the sets that reach the similarity with ``query``."""
        at = np.minimum(np.searchsorted(self.keys, query), len(self.keys) - 1)
        at = at[self.keys[at] == query]
        needed = len(query) - spare(len(query))
        if len(at) < needed:
            return np.zeros(0, int)
        lengths = self.ends[at] - self.starts[at]
        at = at[np.argsort(lengths)]
        n_long = min(needed - 1, int(needed / (LONG_LISTS * np.log2(lengths.max() + 1) * 20 + 1)))
        short, long = at[:len(at) - n_long], at[len(at) - n_long:]
        common = np.zeros(len(self.sizes), dtype=np.int64)
        runs = self.ends[short] - self.starts[short]
        for part in np.split(np.arange(len(short)), np.flatnonzero(np.diff(np.cumsum(runs) // MERGED)) + 1):
            n = runs[part]
            places = np.repeat(self.starts[short[part]] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            common += np.bincount(self.owners[places], minlength=len(self.sizes))
        found = np.flatnonzero(common >= needed - n_long)
        common = common[found]
        for k in long.tolist():
            if not len(found):
                break
            members = self.owners[self.starts[k]:self.ends[k]]
            spot = np.minimum(np.searchsorted(members, found), len(members) - 1)
            common = common + (members[spot] == found)
        return found[100 * common >= PERCENT * (len(query) + self.sizes[found] - common)]


class Forest:
    """Collects links and keeps only those that join two components."""

    def __init__(self):
        self._above: dict[int, int] = {}
        self.edges: list[tuple[int, int]] = []

    def root(self, x: int) -> int:
        above = self._above
        while above.setdefault(x, x) != x:
            above[x] = x = above[above[x]]
        return x

    def join(self, a: int, others: list[int]) -> None:
        top = self.root(a)
        for b in others:
            if (other := self.root(b)) != top:
                self._above[other] = top
                self.edges.append((a, b))


def link_block(ids: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Edges that connect exactly the linked sets of a block.

    The set with the commonest shingles is searched first. What joins its component is not searched
    again: any link from there to a set outside is found from the other side.
    """
    index, forest = SetIndex(sets), Forest()
    length = np.repeat(index.ends - index.starts, index.ends - index.starts)
    common = np.bincount(index.owners, length, minlength=len(sets)) / np.maximum(index.sizes, 1)
    names = ids.tolist()
    first = None
    for q in np.argsort(-common, kind="stable").tolist():
        if first is not None and forest.root(names[q]) == forest.root(first):
            continue
        found = index.linked(sets[q])
        forest.join(names[q], [names[f] for f in found.tolist()])
        first = names[q] if first is None else first
    return forest.edges


def _edges(pairs: list[tuple[int, int]]) -> pa.Table:
    return pa.table({"a": pa.array([p[0] for p in pairs], pa.int64()), "b": pa.array([p[1] for p in pairs], pa.int64())})


def _sets(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(x, dtype=np.uint64) for x in column.to_pylist()]


def find_links(docs: DataFrame, digests: DataFrame) -> DataFrame:
    """Edges (a, b) between digests of different sets that connect exactly the linked ones."""
    spark = docs.sparkSession
    root = scratch_path(spark, "shingles")
    total = digests.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(1, -(-total // (2 * BUCKET_SHINGLES)))
    firsts = digests.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("size"))
    # One less for large sets, as two shingles of a set may look alike where they are compared, and for sets
    # of 3: a linked set of 4 has one shingle more, which can take the place of a common one there.
    needed = F.expr(f"least(size, (size + 1) div 2 + 1) - size * {100 - PERCENT} div 100 - if(size > 1000 or size = 3, 1, 0)")
    # Sets too few of whose shingles recur are out before any hub is listed, and so are copies.
    (shared_counts(docs, buckets).join(firsts, "digest").where(F.col("n") >= needed).select("doc_id", "size")
     .write.parquet(f"{root}/open"))
    still_open = spark.read.parquet(f"{root}/open")
    left = still_open.agg(F.sum("size")).first()[0] or 0
    recurring(with_ids(docs.select("doc_id", "text"), still_open), max(1, -(-left // (2 * BUCKET_SHINGLES)))).write.parquet(f"{root}/recurring")
    seen = spark.read.parquet(f"{root}/recurring")
    rarest = Window.partitionBy("digest").orderBy("n", "hub")
    (seen.groupBy("digest", "hub").agg(F.sum("n").alias("n"))
     .withColumn("rarer", F.sum("n").over(rarest.rowsBetween(Window.unboundedPreceding, 0)))
     .withColumn("shared", F.sum("n").over(Window.partitionBy("digest")))
     .join(firsts, "digest").where((F.col("shared") >= needed) & (F.col("rarer") > F.col("size") * MINOR_HUBS))
     .select("digest", "doc_id", "size", "hub").write.parquet(f"{root}/possible"))
    possible = spark.read.parquet(f"{root}/possible")
    groups = (possible.groupBy("hub").agg(F.count("*").alias("n"), F.min("digest").alias("centre"), F.sum("size").alias("total"))
              .where("n > 1").select("hub", "centre", F.ceil(F.col("total") / GROUP_SHINGLES).alias("blocks")))
    possible.select("digest", "doc_id", "hub").join(groups, "hub").write.parquet(f"{root}/members")
    members = spark.read.parquet(f"{root}/members")

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[bytes] = []
            for s in ta.slices(batch.column(1)):
                owner, keys = shingle_sets(s)
                edges = np.searchsorted(owner, np.arange(len(s.starts) + 1))
                found += [keys[a:b].tobytes() for a, b in zip(edges, edges[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["digest", "keys"])

    met = members.select("digest", "doc_id").distinct()
    (with_ids(docs.select("doc_id", "text"), met).join(met, "doc_id").select("digest", "text")
     .mapInArrow(sets_of, "digest long, keys binary").write.parquet(f"{root}/sets"))
    sets = spark.read.parquet(f"{root}/sets")

    def within(table: pa.Table) -> pa.Table:
        return _edges(link_block(table["digest"].to_numpy(), _sets(table["keys"])))

    edges = (members.where("blocks = 1").join(sets, "digest").select("hub", "digest", "keys")
             .groupBy("hub").applyInArrow(within, "a long, b long"))
    if members.where("blocks > 1").isEmpty():
        return edges
    return edges.union(_large_groups(members.where("blocks > 1"), sets, root))


def _large_groups(members: DataFrame, sets: DataFrame, root: str) -> DataFrame:
    """Edges within groups of any size.

    Every set is first compared with its group's centre, block by block. Sets linked to the centre are
    joined by that; only the others are searched for, in every block of the group.
    """
    spark = members.sparkSession
    members = members.drop("doc_id")
    rows = members.withColumn("block", F.pmod(F.xxhash64("digest"), F.col("blocks"))).join(sets, "digest")
    centres = (members.select("hub", "centre", "blocks").distinct().withColumnRenamed("centre", "digest").join(sets, "digest")
               .withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)"))))

    def to_centre(block: pa.Table, centre: pa.Table) -> pa.Table:
        keep = block.select(["hub", "digest", "block", "blocks"])
        near = np.zeros(block.num_rows, dtype=bool)
        if block.num_rows:
            near[SetIndex(_sets(block["keys"])).linked(_sets(centre["keys"])[0])] = True
        return keep.append_column("near", pa.array(near)).append_column(
            "centre", pa.array(np.full(block.num_rows, centre["digest"][0].as_py()), pa.int64()))

    schema = "hub long, digest long, block long, blocks long, near boolean, centre long"
    centres = centres.toDF(*centres.columns)  # both sides come from one table
    (rows.groupBy("hub", "block").cogroup(centres.groupBy("hub", "block")).applyInArrow(to_centre, schema)
     .write.parquet(f"{root}/near"))
    near = spark.read.parquet(f"{root}/near")
    others = near.where("not near").withColumn("part", F.col("block"))
    parts = others.select("hub", "part").distinct()
    asked = (others.select("hub", "digest", "part", "blocks").join(sets, "digest")
             .withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)"))))
    asked = asked.toDF(*asked.columns)
    held = rows.join(parts, "hub").select("hub", "block", "part", "digest", "keys")

    def across(block: pa.Table, queries: pa.Table) -> pa.Table:
        if not block.num_rows or not queries.num_rows:
            return _edges([])
        index, ids = SetIndex(_sets(block["keys"])), block["digest"].to_numpy()
        forest = Forest()
        for name, query in zip(queries["digest"].to_pylist(), _sets(queries["keys"])):
            forest.join(name, ids[index.linked(query)].tolist())
        return _edges(forest.edges)

    found = held.groupBy("hub", "block", "part").cogroup(asked.groupBy("hub", "block", "part")).applyInArrow(across, "a long, b long")
    return found.union(near.where("near and digest != centre").select("digest", "centre"))


def group_overlapping(docs: DataFrame) -> DataFrame:
    """n_shingles of every document and the smallest doc_id that it reaches by links.

    Texts without words, null ones included, have no shingles and stay alone. Repeated rows and copies
    share a component.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "set-digests")
    set_digests(docs).write.parquet(path)
    digests = spark.read.parquet(path)
    linked = connected_components(find_links(docs, digests))
    firsts = (digests.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first"))
              .join(linked, F.col("digest") == F.col("node"), "left")
              .select("digest", "first", F.coalesce("component", "digest").alias("component")))
    names = firsts.groupBy("component").agg(F.min("first").alias("component_id"))
    named = firsts.join(names, "component").select("digest", "component_id")
    return digests.join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def link_documents(spark: SparkSession, base: str) -> DataFrame:
    """Components of near-duplicate documents."""
    return group_overlapping(read_table(spark, base, "documents"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One row of each component of ``docs``: the smallest doc_id, once however often it was loaded.

    Texts without words all stay, each once too.
    """
    path = scratch_path(docs.sparkSession, "near-duplicates")
    (group_overlapping(docs).groupBy("doc_id").agg(F.min("component_id").alias("component_id"), F.count("*").alias("n"))
     .where("component_id != doc_id or n > 1").write.parquet(path))
    found = docs.sparkSession.read.parquet(path)
    single = docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    repeated = found.where("component_id = doc_id").select("doc_id")
    if repeated.isEmpty():
        return single
    again = with_ids(docs, repeated).join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return single.union(again.select(docs.columns))
