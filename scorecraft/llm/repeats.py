"""Removal of long byte strings that occur more than once in a corpus.

Every string of SPAN bytes holds an anchor that its own content decides, so equal strings hold equal
anchors. Anchors that recur bring their surroundings together. There an enhanced suffix array over the
anchors is scanned with a stack for its common-prefix intervals. In each interval the extensions to the
left tell which occurrences repeat a whole string: the maximal repeats, with all their occurrences.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.llm import textarrays as ta
from scorecraft.llm.idfilter import with_ids
from scorecraft.session import scratch_path
from scorecraft.sources.tables import read_table

SPAN = 200
ANCHOR = 64
"""Bytes that decide an anchor."""
LEFT = SPAN - ANCHOR
"""Bytes before an anchor that a repeated string around it can reach."""
BUCKET_ANCHORS = 500_000
BUCKET_PLACES = 20_000
"""Anchors compared, and surroundings searched, by one task."""
HOT_ANCHOR = 200_000
"""Occurrences in different texts up to which one task sorts an anchor's surroundings (67 MB of them).

Those of still more common anchors are compared string by string, spread over tasks.
"""
LONG = np.dtype(f"V{LEFT + SPAN}")


def text_digests(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return ta.span_hashes(ta.prefix_sums(data), starts, ends).view(np.int64)


def anchors(texts: ta.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, place, hash) of every anchor: the least hash of ANCHOR bytes in some string of SPAN bytes."""
    n = len(texts.data) - ANCHOR + 1
    none = np.zeros(0, dtype=np.int64)
    if n < LEFT + 1:
        return none, none, none.view(np.uint64)
    at = np.arange(n)
    hashes = ta.span_hashes(ta.prefix_sums(texts.data), at, at + ANCHOR)
    ranked = (hashes & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    # Least of every LEFT + 1 neighbours, from running minima within blocks of that size.
    width = LEFT + 1
    blocks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max)
    blocks[:n] = ranked
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:n - LEFT], ahead[LEFT:n])
    lengths = texts.ends - texts.starts
    long = np.flatnonzero(lengths >= SPAN)
    if not len(long):
        return none, none, none.view(np.uint64)
    inside = np.zeros(len(texts.data) + 1, dtype=np.int8)
    np.add.at(inside, texts.starts[long], 1)
    np.add.at(inside, texts.ends[long] - SPAN + 1, -1)
    place = np.unique((least[np.cumsum(inside[:len(least)]) > 0] & np.uint64(0xFFFFFFFF)).astype(np.int64))
    doc = long[np.searchsorted(texts.starts[long], place, side="right") - 1]
    return doc, place - texts.starts[doc], hashes[place]


def describe(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, a digest of the text and the SHA-256 of all of it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, shas = [], [], []
            for s in ta.slices(batch.column(1)):
                sizes.append(s.ends - s.starts)
                digests.append(text_digests(s.data, s.starts, s.ends))
                view = memoryview(np.ascontiguousarray(s.data))
                shas += [hashlib.sha256(view[a:b]).hexdigest() for a, b in zip(s.starts, s.ends)]
            join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(join(sizes)), pa.array(join(digests)), pa.array(shas, pa.string())],
                                             ["doc_id", "n_bytes", "digest", "sha256"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, digest long, sha256 string")


def _places(held: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Different (key, digest, place), sorted."""
    columns = [np.concatenate(c) for c in zip(*held)]
    order = np.lexsort(columns[::-1])
    key, digest, place = (c[order] for c in columns)
    new = np.ones(len(key), dtype=bool)
    new[1:] = (key[1:] != key[:-1]) | (digest[1:] != digest[:-1]) | (place[1:] != place[:-1])
    return key[new], digest[new], place[new]


def _recurring(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key, digest, place) of places whose key occurs at two different places or more."""
    key, digest, place = _places([(ta.gathered(table["key"], np.uint64), ta.gathered(table["digest"], np.int64),
                                   ta.gathered(table["place"], np.uint32))])
    same = key[1:] == key[:-1]
    shared = np.concatenate([same, [False]]) | np.concatenate([[False], same]) if len(key) else np.zeros(0, bool)
    if table["bucket"][0].as_py() < 0:
        shared[:] = True
    return key[shared], digest[shared], place[shared].astype(np.int64)


def _deal_to_texts(digest: np.ndarray, groups: int, columns: dict[str, np.ndarray]) -> pa.Table:
    """Entries of texts packed into one row for each group of texts, for ``by_text``."""
    group = (digest.view(np.uint64) % np.uint64(groups)).astype(np.int64)
    return pa.Table.from_batches([ta.deal(group, {"digest": digest, **columns})])


def by_text(packed: DataFrame, name: str) -> DataFrame:
    """(digest, ``name``): the different entries of every text, from (bucket, digest, two packed columns of longs)."""
    first, second = packed.columns[2:]

    def gather(table: pa.Table) -> pa.Table:
        columns = [ta.gathered(table[c], np.int64) for c in ("digest", first, second)]
        order = np.lexsort(columns[::-1])
        digest, a, b = (c[order] for c in columns)
        new = np.ones(len(digest), dtype=bool)
        new[1:] = (digest[1:] != digest[:-1]) | (a[1:] != a[:-1]) | (b[1:] != b[:-1])
        digest, a, b = digest[new], a[new], b[new]
        texts, starts = np.unique(digest, return_index=True)
        entries = pa.StructArray.from_arrays([pa.array(a), pa.array(b)], [first, second])
        return pa.table({"digest": texts, name: pa.ListArray.from_arrays(pa.array(np.append(starts, len(a)), pa.int32()), entries)})

    return packed.groupBy("bucket").applyInArrow(gather, f"digest long, {name} array<struct<{first}:long,{second}:long>>")


def recurring_anchors(docs: DataFrame, buckets: int) -> DataFrame:
    """Packed (place, key) of anchors that recur, for ``by_text``; copies of a text count as one text.

    Rows of bucket -1 hold keys that may occur over HOT_ANCHOR times, as copies are not told apart there.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            for s in ta.slices(batch.column(0)):
                doc, place, key = anchors(s)
                held.append((key, text_digests(s.data, s.starts, s.ends)[doc], place.astype(np.uint32)))
                if sum(len(h[0]) for h in held) > BUCKET_ANCHORS:
                    yield _deal_places(held, buckets)
                    held = []
        if held:
            yield _deal_places(held, buckets)

    def recurring(table: pa.Table) -> pa.Table:
        key, digest, place = _recurring(table)
        found = _deal_to_texts(digest, buckets, {"place": place, "key": key})
        if table["bucket"][0].as_py() < 0:
            return found
        keys, at = np.unique(ta.gathered(table["key"], np.uint64), return_inverse=True)
        common = keys[np.bincount(at, ta.gathered(table["n"], np.uint32), len(keys)) > HOT_ANCHOR]
        named = pa.table({"bucket": [-1], "digest": [b""], "place": [b""], "key": [common.tobytes()]}, schema=found.schema)
        return pa.concat_tables([found, named]) if len(common) else found

    return (docs.select("text").mapInArrow(spread, "bucket long, key binary, digest binary, place binary, n binary")
            .groupBy("bucket").applyInArrow(recurring, "bucket long, digest binary, place binary, key binary"))


def _deal_places(held: list[tuple[np.ndarray, ...]], buckets: int) -> pa.RecordBatch:
    key, digest, place = _places(held)
    bucket = (key % np.uint64(buckets)).astype(np.int64)
    # Two places stand for a key among other tasks' places. The rest are known to recur and are spread
    # over negative buckets, so that no task gets all places of a very common key. The first one counts them.
    known = np.zeros(len(key), dtype=bool)
    known[2:] = key[2:] == key[:-2]
    bucket[known] = -1 - (ta.mix(digest[known].view(np.uint64) + place[known]) % np.uint64(buckets)).astype(np.int64)
    n = np.ones(len(key), dtype=np.uint32)
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, int)
    n[first] += np.maximum(np.diff(np.append(first, len(key))) - 2, 0).astype(np.uint32)
    return ta.deal(bucket, {"key": key, "digest": digest, "place": place, "n": n})


def _common(strings: np.ndarray, valid: np.ndarray) -> np.ndarray:
    """Length of the common beginning of each row and the one before it; 0 for the first."""
    out = np.zeros(len(strings), dtype=np.int64)
    if len(strings) > 1:
        differs = strings[1:] != strings[:-1]
        out[1:] = np.where(differs.any(1), differs.argmax(1), strings.shape[1])
        out[1:] = np.minimum(out[1:], np.minimum(valid[1:], valid[:-1]))
    return out


def _sorted(strings: np.ndarray, valid: np.ndarray) -> np.ndarray:
    order = np.argsort(valid, kind="stable")
    return order[np.argsort(np.ascontiguousarray(strings[order]).view(f"S{strings.shape[1]}").ravel(), kind="stable")]


def prefix_intervals(common: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(depth, first, last) of the common-prefix intervals of a suffix array, inner ones first."""
    stack: list[tuple[int, int]] = []
    values = common.tolist()
    for i in range(1, len(values) + 1):
        depth, first = values[i] if i < len(values) else 0, i - 1
        while stack and stack[-1][0] > depth:
            top, first = stack.pop()
            yield top, first, i - 1
        if depth >= least and (not stack or stack[-1][0] < depth):
            stack.append((depth, first))


def repeated_around(surroundings: np.ndarray, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far repeated strings of SPAN bytes or more reach to the left and right of each anchor.

    ``surroundings`` holds LEFT bytes before each anchor and SPAN from it on, of which ``before`` and
    ``after`` bytes belong to the text. Both results are 0 where nothing around the anchor repeats.
    """
    reach_left, reach_right = np.zeros(len(before), np.int64), np.zeros(len(before), np.int64)
    right, left = surroundings[:, LEFT:], np.ascontiguousarray(surroundings[:, :LEFT][:, ::-1])
    order = _sorted(right, after)
    common = _common(right[order], after[order])
    # Rank of each left side among all, read backwards from the anchor: neighbours extend furthest.
    rank = np.empty(len(before), np.int64)
    rank[_sorted(left, before)] = np.arange(len(before))
    intervals = np.array(list(prefix_intervals(common, ANCHOR)), dtype=np.int64).reshape(-1, 3)
    size = intervals[:, 2] - intervals[:, 1] + 1
    # Members of all intervals, each interval ordered by left side. In parts, as intervals nest.
    for part in np.split(np.arange(len(size)), np.flatnonzero(np.diff(np.cumsum(size) // 50_000)) + 1):
        n = size[part]
        if not len(n):
            continue
        owner = np.repeat(np.arange(len(n)), n)
        members = order[np.repeat(intervals[part, 1] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
        sort = np.lexsort((rank[members], owner))
        members = members[sort]
        extends = _common(left[members], before[members])
        extends[np.cumsum(n) - n] = 0
        furthest = np.maximum(extends, np.append(extends[1:], 0))
        depth = intervals[part, 0][owner]
        whole = furthest + depth >= SPAN
        np.maximum.at(reach_left, members[whole], furthest[whole])
        np.maximum.at(reach_right, members[whole], depth[whole])
    return reach_left, reach_right


def repeated_spans(rows: DataFrame, places: int, groups: int) -> DataFrame:
    """Packed (start, end) of repeated strings, from texts (digest, text, anchors) with recurring anchors."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = max(1, -(-places // BUCKET_PLACES))
        for batch in batches:
            held: list[tuple[np.ndarray, ...]] = []
            for digest, text, own in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                data = np.frombuffer(text.as_buffer(), dtype=np.uint8)
                at = own.values.field("place").to_numpy(zero_copy_only=False)
                padded = np.concatenate([np.zeros(LEFT, np.uint8), data, np.zeros(SPAN, np.uint8)])
                around = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, LEFT + SPAN)[at]).view(LONG).ravel()
                held.append((own.values.field("key").to_numpy(zero_copy_only=False), np.full(len(at), digest), at, around, np.full(len(at), len(data))))
                if sum(len(h[0]) for h in held) > BUCKET_PLACES:
                    yield _deal_surroundings(held, buckets)
                    held = []
            if held:
                yield _deal_surroundings(held, buckets)

    def search(table: pa.Table) -> pa.Table:
        digest, at, size = (ta.gathered(table[c], np.int64) for c in ("digest", "place", "size"))
        around = ta.gathered(table["around"], np.uint8).reshape(-1, LEFT + SPAN)
        left, right = repeated_around(around, np.minimum(at, LEFT), np.minimum(size - at, SPAN))
        some = right > 0
        return _deal_to_texts(digest[some], groups, {"start": (at - left)[some], "end": (at + right)[some]})

    return (rows.select("digest", F.col("text").cast("binary").alias("text"), "anchors")
            .mapInArrow(spread, "bucket long, digest binary, place binary, around binary, size binary")
            .groupBy("bucket").applyInArrow(search, "bucket long, digest binary, start binary, end binary"))


def repeated_strings(rows: DataFrame, places: int, groups: int) -> DataFrame:
    """Packed (start, end) of repeated strings around very common anchors, compared one by one.

    The strings' hashes are spread over tasks, so a passage that much of the corpus shares is no burden.
    """
    buckets = max(1, -(-places * (LEFT + 1) // BUCKET_ANCHORS))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            for digest, text, own in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                data = np.frombuffer(text.as_buffer(), dtype=np.uint8)
                at = own.values.field("place").to_numpy(zero_copy_only=False)
                starts = np.unique(at[:, None] - np.arange(LEFT + 1))
                starts = starts[(starts >= 0) & (starts + SPAN <= len(data))]
                keys = ta.span_hashes(ta.prefix_sums(data), starts, starts + SPAN)
                held.append((keys, np.full(len(starts), digest), starts.astype(np.uint32)))
                if sum(len(h[0]) for h in held) > BUCKET_ANCHORS:
                    yield _deal_places(held, buckets)
                    held = []
        if held:
            yield _deal_places(held, buckets)

    def recurring(table: pa.Table) -> pa.Table:
        _, digest, place = _recurring(table)
        return _deal_to_texts(digest, groups, {"start": place, "end": place + SPAN})

    return (rows.select("digest", F.col("text").cast("binary").alias("text"), "anchors")
            .mapInArrow(spread, "bucket long, key binary, digest binary, place binary, n binary")
            .groupBy("bucket").applyInArrow(recurring, "bucket long, digest binary, start binary, end binary"))


def _deal_surroundings(held: list[tuple[np.ndarray, ...]], buckets: int) -> pa.RecordBatch:
    key, digest, place, around, size = (np.concatenate(c) for c in zip(*held))
    bucket = (ta.mix(key.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
    return ta.deal(bucket, {"digest": digest, "place": place.astype(np.int64), "around": around, "size": size.astype(np.int64)})


def _united(spans: np.ndarray) -> np.ndarray:
    """Overlapping and touching spans joined, in order."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    ends = np.maximum.accumulate(spans[:, 1])
    starts = np.flatnonzero(np.concatenate([[True], spans[1:, 0] > ends[:-1]]))
    return np.column_stack([spans[starts, 0], ends[np.append(starts[1:], len(spans)) - 1]])


def find_repeats(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All rows described, and (digest, text, spans) of different texts that hold repeated strings.

    Copies of a whole text are one text here; ``copies`` counts them.
    """
    spark = docs.sparkSession
    root = scratch_path(spark, "repeats")
    describe(docs).write.parquet(f"{root}/texts")
    texts = spark.read.parquet(f"{root}/texts")
    total = texts.agg(F.sum("n_bytes")).first()[0] or 0
    buckets = max(1, -(-2 * total // (LEFT * BUCKET_ANCHORS)))
    recurring_anchors(docs, buckets).write.parquet(f"{root}/anchors")
    found = spark.read.parquet(f"{root}/anchors")
    firsts = texts.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    places = by_text(found.where("bucket >= 0"), "anchors")
    places.join(firsts, "digest").select("doc_id", "digest", "anchors").write.parquet(f"{root}/places")
    places = spark.read.parquet(f"{root}/places")
    n_places = places.agg(F.sum(F.size("anchors"))).first()[0] or 0
    # Few keys can be as common as that.
    common = [k for r in found.where("bucket = -1").select("key").collect() for k in np.frombuffer(r["key"], np.int64).tolist()]
    of = lambda keys: lambda a: a["key"].isin(keys)
    hot = {r["key"]: r["n"] for r in places.select(F.explode(F.filter("anchors", of(common))).alias("a")).groupBy("a.key")
           .agg(F.count("*").alias("n")).where(F.col("n") > HOT_ANCHOR).collect()} if common else {}
    (with_ids(docs.select("doc_id", "text"), places).join(places, "doc_id")
     .select("digest", "text", "anchors").write.parquet(f"{root}/holders"))
    holders = spark.read.parquet(f"{root}/holders")
    around = lambda wanted: holders.withColumn("anchors", F.filter("anchors", wanted)).where(F.size("anchors") > 0)
    n_hot = sum(hot.values())
    spans = repeated_spans(around(lambda a: ~of(list(hot))(a)) if hot else holders, n_places - n_hot, buckets)
    if hot:
        spans = spans.union(repeated_strings(around(of(list(hot))), n_hot, buckets))
    spans = by_text(spans, "spans")
    return texts.join(firsts.select("digest", "copies"), "digest"), holders.select("digest", "text").join(spans, "digest")


def _cut(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    kept, at = [], 0
    for a, b in spans:
        kept.append(data[at:a])
        at = b
    return b"".join([*kept, data[at:]])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Sizes and digests of every text after each byte within a repeated SPAN-byte string is removed.

    All occurrences go, the first too. A text with a copy elsewhere goes entirely if it has SPAN bytes;
    shorter, empty and null texts keep all they have. Rows that repeat a document are copies.
    """
    texts, holders = find_repeats(docs)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, runs, shas = [], [], []
            for text, own in zip(batch.column(1), batch.column(2)):
                spans = _united(np.column_stack([own.values.field(c).to_numpy(zero_copy_only=False) for c in ("start", "end")]))
                removed.append(int((spans[:, 1] - spans[:, 0]).sum()))
                runs.append(len(spans))
                shas.append(hashlib.sha256(_cut(text.as_py(), spans.tolist())).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(shas, pa.string())],
                                             ["digest", "removed", "runs", "kept"])

    results = (holders.select("digest", F.col("text").cast("binary").alias("text"), "spans")
               .mapInArrow(cut, "digest long, removed long, runs long, kept string").dropDuplicates(["digest"]))
    copied = (F.col("copies") > 1) & (F.col("n_bytes") >= SPAN)
    return texts.join(results, "digest", "left").select(
        "doc_id", "n_bytes", F.when(copied, F.col("n_bytes")).otherwise(F.coalesce("removed", F.lit(0))).alias("n_removed"),
        F.when(copied, 1).otherwise(F.coalesce("runs", F.lit(0))).cast("long").alias("n_spans"),
        F.when(copied, hashlib.sha256(b"").hexdigest()).otherwise(F.coalesce("kept", "sha256")).alias("kept_sha256"))


def clean_documents(spark: SparkSession, base: str) -> DataFrame:
    """Remove repeated strings from all documents."""
    return remove_repeats(read_table(spark, base, "documents"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated strings cut out of their texts and n_chars, if there, set anew.

    Characters that a cut splits go too. Texts that nothing remains of stay as empty ones.
    """
    texts, holders = find_repeats(docs)
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("end")))
    spans = F.when((F.col("copies") > 1) & (F.col("n_bytes") >= SPAN), whole).otherwise(F.col("spans"))
    found = (texts.join(holders.select("digest", "spans").dropDuplicates(["digest"]), "digest", "left")
             .select("doc_id", spans.alias("spans")).where("spans is not null").dropDuplicates(["doc_id"]))
    names, at = docs.columns, docs.columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            columns = batch.column(0).flatten()
            for text, own in zip(columns[at], batch.column(1)):
                if own.is_valid and text.is_valid:
                    spans = _united(np.column_stack([own.values.field(c).to_numpy(zero_copy_only=False) for c in ("start", "end")]))
                    texts.append(_cut(text.as_py().encode(), spans.tolist()).decode("utf-8", "ignore"))
                else:
                    texts.append(text.as_py())
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    rows = docs.select("doc_id", F.struct("*").alias("row"))  # one column, so that theirs may have any name
    out = rows.join(found, "doc_id", "left").select("row", "spans").mapInArrow(cut, docs.schema)
    return recounted(out)


def recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with n_chars, if there is such a column, counted again."""
    kinds = dict(docs.dtypes)
    return docs.withColumn("n_chars", F.length("text").cast(kinds["n_chars"])) if "n_chars" in kinds else docs
