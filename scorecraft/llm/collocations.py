"""Collocations: word sequences that occur together far more often than their parts would by chance.

A phrase can be frequent only if all its parts are. So a first pass tallies pairs of frequent words by their
hashes alone, and a second one longer windows of which every pair was busy. Of busy windows the words are
listed: these are the candidates. They form double-array tries, which are broadcast. Each task advances the states
of all text positions together, one word further per level, and counts the accepting states it meets.

Words are 64-bit hashes of their language and text, 0 stands between pieces of text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorecraft.llm import textarrays as ta
from scorecraft.session import stored
from scorecraft.sources.tables import read_table

LEAST = 100
"""Occurrences from which a phrase counts."""
LONGEST = 5
RANKING_PARTS = 64
TOP = 2000
"""Phrases reported for each language."""

HELD = 500_000
"""Phrases a task tallies before it passes them on."""
HELD_WORDS = 2_000_000
HELD_WINDOWS = 2_000_000
BUCKET_BYTES = 32_000_000
"""Bytes of text whose words one task adds up."""
BUCKET_WORDS = 4_000_000
"""Words of text whose windows one task adds up."""
SHARD_PHRASES = 1_000_000
"""Candidates in one trie, which bounds what is broadcast to about 50 MB."""
FILTER_BITS = 1 << 26
"""Bits of the maps of frequent words and pairs. With more words than that more windows are tallied, never fewer."""

PIECE_ENDS = b".,;:!?"
# A-Z become a-z, and the signs that end a piece become line feeds, like the line ends that do.
_FOLDED = np.array([10 if b in PIECE_ENDS else b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


class Stream(NamedTuple):
    """Words of some documents in text order, with the bytes they stand for."""

    keys: np.ndarray
    words: ta.Words
    data: np.ndarray
    first: int

    def separated(self) -> np.ndarray:
        """The keys, with a 0 between words of different pieces or documents."""
        ends_piece = np.cumsum(np.concatenate([[0], (self.data >= 10) & (self.data <= 13)]))
        w = self.words
        apart = (ends_piece[w.starts[1:]] > ends_piece[w.ends[:-1]]) | (w.doc[1:] != w.doc[:-1])
        out = np.zeros(len(self.keys) + int(apart.sum()), dtype=np.uint64)
        out[np.arange(len(self.keys)) + np.concatenate([[0], np.cumsum(apart)])[:len(self.keys)]] = self.keys
        return out

    def texts(self, at: np.ndarray) -> pa.Array:
        """The words at some places, as bytes."""
        w = self.words
        edges = np.column_stack([w.starts, w.ends]).ravel()  # every second span is what stands between two words
        spans = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(self.data)])
        return spans.take(pa.array(2 * at))


def streams(batch: pa.RecordBatch) -> Iterator[Stream]:
    """The words of a batch (text, lang)."""
    seed = lambda lang: int.from_bytes(hashlib.blake2b(lang.encode("utf-8"), digest_size=8).digest(), "little")
    langs = batch.column(1).dictionary_encode()
    seeds = np.array([seed(x) for x in langs.dictionary.to_pylist()], dtype=np.uint64)[langs.indices.to_numpy()]
    for s in ta.slices(batch.column(0)):
        data = _FOLDED[s.data]
        words = ta.words_of(s._replace(data=data))
        if len(words.starts):
            keys = ta.mix(ta.span_hashes(ta.prefix_sums(data), words.starts, words.ends) + seeds[s.first + words.doc])
            yield Stream(np.maximum(keys, 1), words, data, s.first)


def count_words(docs: DataFrame) -> DataFrame:
    """(lang, key, word, n) of the words in (text, lang) that occur LEAST times.

    Rows without a word count the rarer ones together, so that each language's rows add up to all its words.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-size // BUCKET_BYTES))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        names: list[pa.Array] = []
        langs: dict[str, int] = {}

        def merged() -> None:
            words = pa.concat_arrays(names)
            key, n, lang, at = _added_up(*(np.concatenate(c) for c in zip(*held)), np.arange(len(words)))
            held[:], names[:] = [(key, n, lang)], [words.take(pa.array(at))]

        def passed_on() -> pa.RecordBatch:
            """One row for each language and bucket. Words hold no line feeds, so these stand between them."""
            merged()
            key, n, lang = held[0]
            group = lang * buckets + (key % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(group, kind="stable")
            sizes = np.unique(group, return_counts=True)[1]
            lists = pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]), names[0].take(pa.array(order)))
            dealt = ta.deal(group, {"key": key, "n": n})
            group = dealt.column(0).to_numpy()
            known = list(langs)
            return pa.RecordBatch.from_arrays(
                [pa.array([known[k] for k in group // buckets], pa.string()), pa.array(group % buckets), *dealt.columns[1:],
                 pc.binary_join(lists, pa.scalar(b"\n", pa.large_binary())).cast(pa.binary())], ["lang", "bucket", "key", "n", "words"])

        for batch in batches:
            own = batch.column(1).dictionary_encode()
            codes = np.array([langs.setdefault(x, len(langs)) for x in own.dictionary.to_pylist()], np.int64)[own.indices.to_numpy()]
            for s in streams(batch):
                key, n, at = _added_up(s.keys, np.ones(len(s.keys), np.int64), np.arange(len(s.keys)))
                held.append((key, n, codes[s.first + s.words.doc[at]]))
                names.append(s.texts(at))
                if sum(len(h[0]) for h in held) > HELD_WORDS:
                    merged()
                    if len(held[0][0]) > HELD_WORDS // 2:
                        yield passed_on()
                        held, names = [], []
        if held:
            yield passed_on()

    def add_up(table: pa.Table) -> pa.Table:
        key = ta.gathered(table["key"], np.uint64)
        key, n, at = _added_up(key, ta.gathered(table["n"], np.int64), np.arange(len(key)))
        words = b"\n".join(table["words"].to_pylist()).split(b"\n")
        often = n >= LEAST
        return pa.table({"lang": pa.array([table["lang"][0].as_py()] * (int(often.sum()) + 1), pa.string()),
                         "key": pa.array([*key[often].view(np.int64).tolist(), None], pa.int64()),
                         "word": pa.array([*(words[k].decode("utf-8") for k in at[often].tolist()), None], pa.string()),
                         "n": pa.array([*n[often].tolist(), int(n[~often].sum())], pa.int64())})

    return (docs.mapInArrow(spread, "lang string, bucket long, key binary, n binary, words binary")
            .groupBy("lang", "bucket").applyInArrow(add_up, "lang string, key long, word string, n long"))


def _bitmap(rows: DataFrame) -> np.ndarray:
    """A map of FILTER_BITS bits, of which those named by the first bits of the column ``key`` are set."""
    place = F.shiftrightunsigned("key", 64 - FILTER_BITS.bit_length() + 1)
    pages = rows.groupBy((place / 32768).cast("int").alias("page")).agg(F.bitmap_construct_agg(place % 32768).alias("bits"))
    out = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for page, bits in pages.collect():  # at most FILTER_BITS / 8 bytes in all
        out[page * 4096:(page + 1) * 4096] = np.frombuffer(bits, np.uint8)
    return out


def _marked(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = (keys >> np.uint64(64 - FILTER_BITS.bit_length() + 1)).astype(np.int64)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def _added_up(key: np.ndarray, n: np.ndarray, *others: np.ndarray) -> tuple[np.ndarray, ...]:
    """Different keys with the sums of their counts and their first entries of other columns."""
    order = np.argsort(key, kind="stable")
    at = np.flatnonzero(np.concatenate([[True], key[order][1:] != key[order][:-1]])) if len(key) else order
    return key[order[at]], np.add.reduceat(n[order], at) if len(key) else n, *(c[order[at]] for c in others)


def _joined(held: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    return _added_up(*(np.concatenate(c) for c in zip(*held)))


def _frequent_pairs(words: np.ndarray, word_bits: np.ndarray) -> np.ndarray:
    """Positions of a frequent word that another one follows."""
    frequent = _marked(word_bits, words) & (words > 0)
    return np.flatnonzero(frequent[:-1] & frequent[1:])


def _linked_windows(words: np.ndarray, word_bits: np.ndarray, pair_bits: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(width, places, keys) of all windows of 2 to LONGEST words in which every pair is busy."""
    linked = np.zeros(len(words), dtype=bool)
    at = _frequent_pairs(words, word_bits)
    if not len(at):
        return
    linked[at] = _marked(pair_bits, ta.window_hashes(words, 2)[at])
    reach = linked
    for width in range(2, LONGEST + 1):
        if width > 2:
            reach = reach & np.concatenate([linked[width - 2:], np.zeros(width - 2, bool)])[:len(words)]
        at = np.flatnonzero(reach)
        if not len(at):
            return
        yield width, at, ta.window_hashes(words, width)[at]


def busy_windows(docs: DataFrame, buckets: int, word_bits, pair_bits=None) -> DataFrame:
    """First 32 bits, as ``key``, of the hashes of windows found LEAST times; others may share them.

    The windows are pairs of frequent words or, if busy pairs are given, longer ones. One takes five bytes
    in the shuffle: its bucket is known by the last bits of its hash, and a count need not tell more than
    that LEAST is reached.
    """
    most = min(LEAST, 255)

    def keys_of(words: np.ndarray) -> np.ndarray:
        if pair_bits is None:
            return ta.window_hashes(words, 2)[_frequent_pairs(words, word_bits.value)]
        found = [keys for width, _, keys in _linked_windows(words, word_bits.value, pair_bits.value) if width > 2]
        return np.concatenate([np.zeros(0, np.uint64), *found])

    def passed_on(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        key, n = _joined(held)
        return ta.deal((key % np.uint64(buckets)).astype(np.int64), {"key": (key >> np.uint64(32)).astype(np.uint32), "n": np.minimum(n, most).astype(np.uint8)})

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            for s in streams(batch):
                keys = keys_of(s.separated())
                held.append(_added_up(keys, np.ones(len(keys), np.int64)))
                if sum(len(h[0]) for h in held) > HELD_WINDOWS:
                    yield passed_on(held)
                    held = []
        if held:
            yield passed_on(held)

    def add_up(table: pa.Table) -> pa.Table:
        key, n = _added_up(ta.gathered(table["key"], np.uint32), ta.gathered(table["n"], np.uint8).astype(np.int64))
        return pa.table({"key": (key[n >= most].astype(np.uint64) << np.uint64(32)).view(np.int64)})

    return (docs.mapInArrow(spread, "bucket long, key binary, n binary")
            .groupBy("bucket").applyInArrow(add_up, "key long"))


def candidate_phrases(docs: DataFrame, buckets: int, word_bits, busy_bits) -> DataFrame:
    """``words`` of all different busy windows that occur LEAST times.

    Busy windows share places in their map with rare ones, the more so the larger the corpus. Counting them by
    their whole hashes leaves out the rare ones, so that the tries grow with the phrases they are to find.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def passed_on(key: np.ndarray, n: np.ndarray, words: np.ndarray) -> pa.RecordBatch:
            return ta.deal((key % np.uint64(buckets)).astype(np.int64), {"key": key, "n": n, "words": words})

        for batch in batches:
            for s in streams(batch):
                words = s.separated()
                for width, at, keys in _linked_windows(words, word_bits.value, busy_bits.value):
                    busy = _marked(busy_bits.value, keys)
                    key, n, first = _added_up(keys[busy], np.ones(int(busy.sum()), np.int64), at[busy])
                    held.append((key, n, np.pad(words[first[:, None] + np.arange(width)], ((0, 0), (0, LONGEST - width)))))
                if sum(len(h[0]) for h in held) > HELD:
                    held = [_joined(held)]
                    if len(held[0][0]) > HELD // 2:
                        yield passed_on(*held[0])
                        held = []
        if held:
            yield passed_on(*_joined(held))

    def frequent(table: pa.Table) -> pa.Table:
        key = ta.gathered(table["key"], np.uint64)
        _, n, at = _added_up(key, ta.gathered(table["n"], np.int64), np.arange(len(key)))
        return pa.table({"words": _lists(ta.gathered(table["words"], np.uint64).reshape(-1, LONGEST)[at[n >= LEAST]])})

    return (docs.mapInArrow(spread, "bucket long, key binary, n binary, words binary")
            .groupBy("bucket").applyInArrow(frequent, "words array<long>"))


def _lists(words: np.ndarray) -> pa.Array:
    """Each row's words without the zeros after them."""
    sizes = (words > 0).sum(1)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(words[words > 0].view(np.int64)))


class DoubleArray(NamedTuple):
    """A trie over word codes. Word ``c`` leads from state ``s`` to ``base[s] + c`` if ``check`` there is ``s``.

    The code of a word is its place in the sorted ``vocabulary``, from 1. The root is state 0.
    """

    vocabulary: np.ndarray
    base: np.ndarray
    check: np.ndarray


def build_trie(phrases: np.ndarray) -> tuple[DoubleArray, np.ndarray]:
    """Trie of the rows of ``phrases`` (words, then zeros) and the state that accepts each row."""
    vocabulary = np.unique(phrases[phrases > 0])
    codes = np.where(phrases > 0, np.searchsorted(vocabulary, phrases) + 1, 0)
    radix = len(vocabulary) + 1
    # Nodes are different beginnings of phrases, numbered level by level; 0 is the root.
    node, parents, letters, total = np.zeros(len(phrases), np.int64), [np.zeros(1, np.int64)], [np.zeros(1, np.int64)], 1
    for level in range(phrases.shape[1]):
        on = np.flatnonzero(codes[:, level])
        steps, at = np.unique(node[on] * radix + codes[on, level], return_inverse=True)
        node[on] = total + at
        parents.append(steps // radix)
        letters.append(steps % radix)
        total += len(steps)
    parent, letter = np.concatenate(parents), np.concatenate(letters)
    # Children of one node stand together, as a level's steps are sorted by node.
    inner, first, size = np.unique(parent[1:], return_index=True, return_counts=True)
    base = np.zeros(total, np.int64)
    taken = np.zeros(2 * total + 2 * radix, dtype=bool)
    taken[:radix] = True  # keeps every base at 0 or above
    free = last = radix
    several = np.flatnonzero(size > 1)
    for k in several[np.argsort(-size[several], kind="stable")].tolist():  # large nodes first, small ones fill the gaps
        own = letter[1 + first[k]:1 + first[k] + size[k]]
        while taken[free]:
            free += 1
        # No room was found before ``last`` for nodes at least as large, so only small ones look there again.
        start = max(free, last) if len(own) > 3 else free
        while True:
            if start + 128 + radix > len(taken):
                taken = np.concatenate([taken, np.zeros(len(taken) + 128, dtype=bool)])
            tried = start + np.flatnonzero(~taken[start:start + 128])
            fits = ~taken[tried[:, None] - own[0] + own].any(1)
            if fits.any():
                break
            start += 128
        last = start
        base[inner[k]] = tried[fits.argmax()] - own[0]
        taken[base[inner[k]] + own] = True
    # A single child goes wherever a place is left.
    single = np.flatnonzero(size == 1)
    places = np.flatnonzero(~np.concatenate([taken, np.zeros(len(single), dtype=bool)]))[:len(single)]
    base[inner[single]] = places - letter[1 + first[single]]
    state = base[parent] + letter
    state[0] = 0
    length = int(max(state.max(), base.max())) + radix + 1
    bases, check = np.zeros(length, np.int32), np.full(length, -1, np.int32)
    bases[state] = base
    check[state[1:]] = state[parent[1:]]
    return DoubleArray(vocabulary, bases, check), state[node]


def accepted(trie: DoubleArray, words: np.ndarray) -> np.ndarray:
    """How often each state is met from any position of ``words``."""
    code = np.minimum(np.searchsorted(trie.vocabulary, words), len(trie.vocabulary) - 1)
    code = np.where(trie.vocabulary[code] == words, code + 1, 0)
    n = np.zeros(len(trie.base), dtype=np.int64)
    at, state = np.arange(len(words)), np.zeros(len(words), np.int64)
    for level in range(LONGEST):
        inside = at + level < len(words)
        at, state = at[inside], state[inside]
        onward = trie.base[state] + code[at + level]
        goes = (trie.check[onward] == state) & (code[at + level] > 0)
        at, state = at[goes], onward[goes]
        n += np.bincount(state, minlength=len(n))
    return n


def count_phrases(docs: DataFrame, candidates: DataFrame, buckets: int) -> DataFrame:
    """(words, n): occurrences of the candidate phrases ``words`` in all texts, trie by trie."""
    spark = docs.sparkSession
    shards = max(1, -(-candidates.count() // SHARD_PHRASES))

    def build(table: pa.Table) -> pa.Table:
        lists = table["words"].combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        words = np.zeros((len(sizes), LONGEST), np.uint64)
        words[np.arange(LONGEST) < sizes[:, None]] = lists.flatten().to_numpy().view(np.uint64)
        trie, states = build_trie(words)
        shard = table["shard"][0].as_py()
        none = [None] * len(states)
        return pa.table({"shard": [shard] * (len(states) + 1), "state": pa.array([*states.tolist(), -1], pa.int64()),
                         "words": pa.concat_arrays([lists, pa.array([None], lists.type)]),
                         **{name: pa.array([*none, part.tobytes()], pa.binary()) for name, part in trie._asdict().items()}})

    built = stored(candidates.select(F.pmod(F.xxhash64(F.col("words")[0], F.col("words")[1]), F.lit(shards)).alias("shard"), "words")
                   .groupBy("shard").applyInArrow(build, "shard long, state long, words array<long>, vocabulary binary, base binary, check binary"))
    tries = built.where("state = -1").select("shard", "vocabulary", "base", "check")

    def counted(shard: int, trie) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            n = np.zeros(len(trie.value.base), np.int64)
            for batch in batches:
                for s in streams(batch):
                    n += accepted(trie.value, s.separated())
            met = np.flatnonzero(n)
            parts = ta.deal(met % buckets, {"state": met, "n": n[met]})
            yield pa.RecordBatch.from_arrays([pa.array(np.full(parts.num_rows, shard)), *parts.columns], ["shard", "bucket", "state", "n"])

        return docs.mapInArrow(run, "shard long, bucket long, state binary, n binary")

    def add_up(table: pa.Table) -> pa.Table:
        state, n = _added_up(ta.gathered(table["state"], np.int64), ta.gathered(table["n"], np.int64))
        return pa.table({"shard": np.full(len(state), table["shard"][0].as_py()), "state": state, "n": n})

    found = spark.createDataFrame([], "shard long, bucket long, state binary, n binary")
    for shard in range(shards):
        for row in tries.where(F.col("shard") == shard).collect():  # one trie of bounded size
            kinds = (np.uint64, np.int32, np.int32)
            trie = DoubleArray(*(np.frombuffer(part, kind) for part, kind in zip(row[1:], kinds)))
            found = found.union(counted(shard, spark.sparkContext.broadcast(trie)))
    sums = found.groupBy("shard", "bucket").applyInArrow(add_up, "shard long, state long, n long")
    return sums.join(built.where("state >= 0"), ["shard", "state"]).select("words", "n")


def mine_collocations(docs: DataFrame) -> DataFrame:
    """Each language's TOP phrases of 2 to LONGEST words by how much more often they occur than by chance.

    A phrase that occurs ``a`` times is cut where ``1000 a n / (l r)`` is least, with ``n`` words in the
    language and ``l`` and ``r`` occurrences of the two parts. Phrases that occur only within one longer
    phrase are left out. Ties go to the more frequent phrase, then to the first in byte order. A missing
    language is ``und``. Null and empty texts have no words, repeated rows count again, other columns are ignored.
    """
    sc = docs.sparkSession.sparkContext
    lang = F.coalesce(F.col("lang"), F.lit("und")) if "lang" in docs.columns else F.lit("und")
    texts = docs.select("text", lang.alias("lang"))
    words = stored(count_words(texts))
    totals = stored(words.groupBy("lang").agg(F.sum("n").alias("n")))
    frequent = stored(words.where("word is not null"))
    buckets = max(1, -(-(totals.agg(F.sum("n")).first()[0] or 0) // BUCKET_WORDS))

    word_bits = sc.broadcast(_bitmap(frequent))
    pairs = stored(busy_windows(texts, buckets, word_bits))
    longer = busy_windows(texts, buckets, word_bits, sc.broadcast(_bitmap(pairs)))
    candidates = stored(candidate_phrases(texts, buckets, word_bits, sc.broadcast(_bitmap(pairs.union(longer)))))
    phrases = stored(count_phrases(texts, candidates, buckets).where(F.col("n") >= LEAST))

    size = F.size("words")
    counts = phrases.union(frequent.select(F.array("key"), "n"))
    first, rest = counts.toDF("left", "l"), counts.toDF("right", "r")
    within = (phrases.where(size > 2).select(F.explode(F.array(F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1))).alias("words"), "n")
              .distinct())
    named = (phrases.join(within, ["words", "n"], "left_anti")
             .select("words", F.col("n").alias("a"), F.posexplode("words").alias("place", "key"))
             .join(frequent.select("key", "lang", "word"), "key").groupBy("words", "a", "lang")
             .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda w: w["word"]), " ").alias("phrase")))
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    cuts = (named.join(totals, "lang").select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
            .withColumn("left", F.slice("words", F.lit(1), F.col("cut"))).withColumn("right", F.slice("words", F.col("cut") + 1, size - F.col("cut")))
            .join(first, "left").join(rest, "right")
            .withColumn("x", exact("a") * exact("n") * F.lit(1000).cast("decimal(4,0)")).withColumn("y", exact("l") * exact("r"))
            .withColumn("score", F.expr("x div y")))
    best = (cuts.groupBy("words", "lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("b"))
            .select("lang", "phrase", "a", "b.l", "b.r", "n", "b.score"))
    # A language is ranked in parts first, so that no task sorts more of its phrases than the parts' best.
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))
    leading = (best.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
               .where(F.col("rank") <= TOP))
    return (leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= TOP)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def mine_documents(spark: SparkSession, base: str) -> DataFrame:
    """Collocations of all documents."""
    return mine_collocations(read_table(spark, base, "documents"))
