"""Toxicity scores for whole texts that look through disguised spelling.

Disguised words (``1d10t``, ``s t u p i d``, ``looooser``) are read as a noisy channel: a lattice of
the letters each sign may stand for, in which a blank is nothing or a word break, is decoded by Viterbi
search under a vocabulary and, for other words, a character model of the whole corpus. Words and word beginnings that labelled toxic documents share then score the restored text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.llm import textarrays as ta
from scorecraft.sources.tables import read_table

FIT_ROWS = 20_000
"""Most labelled documents that the word evidence is learned from."""
FOLDS, HELD_OUT = 5, 0
BEGINNINGS = (4, 5, 6, 7)
"""Lengths in bytes of the word beginnings that count as evidence, beside whole words."""
MIN_TOXIC = 3
"""Toxic documents in which a word or beginning must occur before it counts."""
EVIDENCE = 3

#: Letters that a sign may stand for inside a word; a sign may also stand for nothing.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou"}
SWAP_COST, DROP_COST, REPEAT_COST = 0.5, 2.0, 0.3
VOCABULARY = 20_000
"""Most words that restored text is preferably made of."""
UNKNOWN_COST = 2.3
"""Cost of a word outside the vocabulary, as if one in ten were; its letters cost too."""
_SIGNS = np.frombuffer("".join(STANDS_FOR).encode(), dtype=np.uint8)
_STOPS = np.frombuffer(b".,;:!?", dtype=np.uint8)
_LETTERS = 28  # word edge, a to z, any other letter


def _letter_codes(data: np.ndarray) -> np.ndarray:
    low = ta.lower_latin(data).astype(np.int64)
    return np.where((low >= 97) & (low <= 122), low - 96, np.where(low >= 128, 27, 0))


def letter_counts(docs: DataFrame) -> np.ndarray:
    """Counts of letter triples over all texts; word edges count as a letter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_LETTERS ** 3, dtype=np.int64)
        for batch in batches:
            for s in ta.slices(batch.column(0)):
                c = np.concatenate([[0, 0], _letter_codes(s.data), [0]])
                total += np.bincount((c[:-2] * _LETTERS + c[1:-1]) * _LETTERS + c[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["triple", "n"])

    rows = (docs.select("text").mapInArrow(run, "triple long, n long")
            .groupBy("triple").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(_LETTERS ** 3)
    counts[rows["triple"]] = rows["n"]
    return counts.reshape(_LETTERS, _LETTERS, _LETTERS)


def common_words(texts: DataFrame) -> dict[str, int]:
    """In how many labelled texts words of two or more plain letters occur; those of toxic texts come first."""
    word = F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word")
    rows = (texts.select(word, "toxic").where("word rlike '^[a-z]{2,24}$'").groupBy("word").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"))
            .where(F.col("n") >= MIN_TOXIC).orderBy(F.desc("toxic"), F.desc("n"), "word").limit(VOCABULARY).collect())
    return {r["word"]: r["n"] for r in rows}


class Restorer(dict):
    """Maps a disguised word or run of letters to its likeliest plain spelling; remembers what it has decoded."""

    def __init__(self, counts: np.ndarray, words: dict[str, int] | None = None):
        super().__init__()
        smooth = counts + 0.1
        self.costs = (-np.log(smooth / smooth.sum(2, keepdims=True))).tolist()
        words = words or {}
        total = sum(words.values())
        self.words = {w: math.log(total / n) for w, n in words.items()}
        self.beginnings = {w[:k] for w in words for k in range(1, len(w) + 1)}

    def __missing__(self, word: str) -> str:
        if len(self) > 100_000:
            self.clear()
        self[word] = found = self._decode(word)
        return found

    def _end_cost(self, state: tuple[int, int] | str) -> float:
        """Cost of ending a word in this state; none before its first letter."""
        if state in ("", (0, 0)):
            return 0.0
        if isinstance(state, str):
            return self.words.get(state, math.inf)
        return self.costs[state[0]][state[1]][0] + UNKNOWN_COST

    def _decode(self, word: str) -> str:
        # A state is the beginning of a known word, or the last two letters of any other. Each text is its
        # last letter and the text before that, so that long runs are not copied at every step.
        paths: dict[tuple[int, int] | str, tuple[float, tuple]] = {(0, 0): (0.0, ()), "": (0.0, ())}
        previous = ""
        for sign in word:
            reached: dict[tuple[int, int] | str, tuple[float, tuple]] = {}
            choices = [(x, SWAP_COST) for x in STANDS_FOR.get(sign, "")]
            if sign.isalpha():
                choices = [(sign, 0.0)] + ([("", REPEAT_COST)] if sign == previous else [])
            else:
                choices.append(("", DROP_COST if sign in STANDS_FOR else 0.0))
            for state, (cost, text) in paths.items():
                for letter, extra in choices:
                    spent, key, longer = cost + extra, state, text
                    if letter:
                        longer = (text, letter)
                        if isinstance(state, str):
                            key = state + letter
                            if key not in self.beginnings:
                                continue
                        else:
                            c = ord(letter) - 96 if "a" <= letter <= "z" else 27
                            spent, key = spent + self.costs[state[0]][state[1]][c], (state[1], c)
                    if key not in reached or spent < reached[key][0]:
                        reached[key] = spent, longer
            if sign.isspace():
                ended = [(cost + self._end_cost(state), k, text) for k, (state, (cost, text)) in enumerate(paths.items())
                         if state not in ("", (0, 0))]
                if ended and (best := min(ended, key=lambda e: e[:2]))[0] < math.inf:
                    for start in ("", (0, 0)):
                        if start not in reached or best[0] < reached[start][0]:
                            reached[start] = best[0], (best[2], " ")
            else:
                previous = sign
            paths = reached
        text = min((cost + self._end_cost(state), k, text) for k, (state, (cost, text)) in enumerate(paths.items()))[2]
        letters = []
        while text:
            text, letter = text
            letters.append(letter)
        return "".join(reversed(letters))


def _disguised(data: np.ndarray, raw: ta.Words, words: ta.Words) -> tuple[ta.Words, ta.Words]:
    """Words that may hide another spelling, and runs of three or more single letters.

    A run can hold signs that stand for letters, but not only such signs, and a full stop or the like after
    its last letter ends it.
    """
    n = len(data)
    letter = ta.is_letter(data)
    ascii_letter = letter & (data < 128)
    before = lambda flags: np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    inside = lambda sums, w: sums[w.ends] - sums[w.starts]
    letters, others = before(letter), before(~letter)
    tripled = np.zeros(n, dtype=bool)
    tripled[2:] = ascii_letter[2:] & (data[2:] == data[1:-1]) & (data[1:-1] == data[:-2])
    odd = (inside(letters, words) >= 2) & ((inside(others, words) > 0) | (inside(before(tripled), words) > 0))
    length, plain = raw.ends - raw.starts, ascii_letter | np.isin(data, _SIGNS)
    single = (length == 1) & plain[raw.starts]
    closing = (length == 2) & plain[raw.starts] & np.isin(data[raw.ends - 1], _STOPS)
    joined = single[:-1] & (single | closing)[1:] & (raw.doc[1:] == raw.doc[:-1])
    edges = np.flatnonzero(np.diff(np.concatenate([[False], joined, [False]]).astype(np.int8)))
    first, last = edges[::2], edges[1::2]
    starts, ends = raw.starts[first], raw.starts[last] + 1
    long = (last - first >= 2) & (letters[ends] > letters[starts])
    return ta.Words(*(x[odd] for x in words)), ta.Words(starts[long], ends[long], raw.doc[first[long]])


def evidence_keys(texts: ta.Texts, restore: Restorer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, key, word) of every word and word beginning of a slice, disguised words restored."""
    data = ta.lower_latin(texts.data)
    raw = ta.words_of(texts)
    signs = np.isin(data, np.frombuffer(b"$@!|+(", dtype=np.uint8))
    lone = signs & ~np.concatenate([[False], signs[:-1]]) & np.concatenate([ta.is_letter(data[1:]), [False]])
    words = ta.trimmed(raw, ta.is_letter(data) | ta.is_digit(data) | lone)
    sums = ta.prefix_sums(data)
    docs, keys, number = _span_keys(sums, words)
    restored, owners = [], []
    for group in _disguised(data, raw, words):
        for a, b, doc in zip(*(x.tolist() for x in group)):
            plain = restore[data[a:b].tobytes().decode("utf-8", "replace")].encode().split()
            restored += plain
            owners += [doc] * len(plain)
    if restored:
        ends = np.cumsum([len(r) for r in restored])
        spans = ta.Words(np.concatenate([[0], ends[:-1]]), ends, np.array(owners))
        more_docs, more, places = _span_keys(ta.prefix_sums(np.frombuffer(b"".join(restored), dtype=np.uint8)), spans)
        docs, keys = np.concatenate([docs, more_docs]), np.concatenate([keys, more])
        number = np.concatenate([number, places + len(words.doc)])
    return docs, keys, number


def _span_keys(sums: np.ndarray, words: ta.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    numbers, keys = [np.arange(len(words.doc))], [ta.span_hashes(sums, words.starts, words.ends) | np.uint64(1)]
    for k in BEGINNINGS:
        long = np.flatnonzero(words.ends - words.starts > k)
        numbers.append(long)
        keys.append(ta.span_hashes(sums, words.starts[long], words.starts[long] + k) & ~np.uint64(1))
    number = np.concatenate(numbers)
    return words.doc[number], np.concatenate(keys), number


class ToxicityModel:
    """Log-odds of words and word beginnings, and a logistic score over a text's strongest ones."""

    def __init__(self, restore: Restorer, keys: np.ndarray, weights: np.ndarray):
        order = np.argsort(keys)
        self.restore, self.keys, self.weights = restore, keys[order], np.sort(weights)
        self.ranks = np.argsort(np.argsort(weights, kind="stable"))[order]
        self.coefficients = np.array([-2.0, *[0.5] * EVIDENCE])

    def strongest(self, texts: ta.Texts) -> np.ndarray:
        """The EVIDENCE largest weights among different words of each document, 0 where there are fewer.

        A word counts by the strongest of itself and its beginnings, so short words count as long ones do.
        """
        out = np.zeros((len(texts.starts), EVIDENCE))
        docs, keys, number = evidence_keys(texts, self.restore)
        if not len(self.keys) or not len(keys):
            return out
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = self.keys[at] == keys
        best, owner = np.full(number.max() + 1, -1), np.zeros(number.max() + 1, np.int64)
        np.maximum.at(best, number[known], self.ranks[at[known]])
        owner[number] = docs
        pairs = np.unique(owner[best >= 0] * len(self.keys) + best[best >= 0])
        docs, weights = pairs // len(self.keys), self.weights[pairs % len(self.keys)]
        order = np.lexsort((-weights, docs))
        docs, weights = docs[order], weights[order]
        place = np.arange(len(docs)) - np.searchsorted(docs, docs)
        top = place < EVIDENCE
        out[docs[top], place[top]] = weights[top]
        return out

    def fit_scores(self, evidence: np.ndarray, toxic: np.ndarray) -> None:
        """Penalised logistic regression by Newton steps."""
        x = np.column_stack([np.ones(len(evidence)), evidence])
        w = np.zeros(x.shape[1])
        for _ in range(30):
            p = 1 / (1 + np.exp(-x @ w))
            slope = x.T @ (p - toxic) + 0.1 * w
            w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), slope)
        self.coefficients = w

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.coefficients[0] + evidence @ self.coefficients[1:])))


def fold(doc_id: str = "doc_id") -> F.Column:
    return F.crc32(F.col(doc_id).cast("string")) % FOLDS


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from at most FIT_ROWS labelled documents outside the held-out fold.

    Three folds give the word evidence and the fourth calibrates the score. Labels other than 0 and 1
    are left out; with none usable, every text scores low.
    """
    sample = (labels.where("toxic in (0, 1)").select("doc_id", "toxic", fold().alias("fold"))
              .where(F.col("fold") != HELD_OUT).orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ROWS))
    # At most FIT_ROWS rows of two numbers, so every task can hold them.
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic", "fold")
    restore = Restorer(letter_counts(docs), common_words(texts))
    learning, judging = texts.where(F.col("fold") != FOLDS - 1), texts.where(F.col("fold") == FOLDS - 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            for s in ta.slices(batch.column(0)):
                owners, keys, _ = evidence_keys(s, restore)
                order = np.lexsort((owners, keys))
                owners, keys = owners[order], keys[order]
                new = np.ones(len(keys), dtype=bool)
                new[1:] = (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])
                owners, keys = owners[new], keys[new]
                firsts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else []
                hits = toxic[s.first + owners]
                n_toxic = np.add.reduceat(hits, firsts) if len(keys) else hits
                n_clean = np.add.reduceat(1 - hits, firsts) if len(keys) else hits
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[firsts].view(np.int64) if len(keys) else [], pa.int64()),
                     pa.array(n_toxic, pa.int64()), pa.array(n_clean, pa.int64())], ["key", "toxic", "clean"])

    sizes = {r["toxic"]: r["n"] for r in sample.where(F.col("fold") != FOLDS - 1).groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    found = (learning.mapInArrow(count, "key long, toxic long, clean long").groupBy("key")
             .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .where((F.col("toxic") >= MIN_TOXIC)
                    & (F.col("toxic") * max(sizes.get(0, 0), 1) > 8 * F.col("clean") * max(sizes.get(1, 0), 1)))
             .toPandas())
    base = math.log((sizes.get(0, 0) + 1) / (sizes.get(1, 0) + 1))
    weights = np.log((found["toxic"] + 0.1) / (found["clean"] + 0.5)).to_numpy() + base
    model = ToxicityModel(restore, found["key"].to_numpy(np.int64).view(np.uint64), weights)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [model.strongest(s) for s in ta.slices(batch.column(0))]
            evidence = np.concatenate(parts) if parts else np.zeros((0, EVIDENCE))
            yield pa.RecordBatch.from_arrays(
                [batch.column(1).cast(pa.int32()), *(pa.array(c) for c in evidence.T)],
                ["toxic", *(f"e{k}" for k in range(EVIDENCE))])

    columns = ", ".join(f"e{k} double" for k in range(EVIDENCE))
    judged = judging.mapInArrow(look, f"toxic int, {columns}").toPandas()
    if judged["toxic"].nunique() == 2:
        model.fit_scores(judged.drop(columns="toxic").to_numpy(), judged["toxic"].to_numpy())
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted for every text.

    Null and empty texts carry no evidence and get the lowest score. Repeated rows score alike, and
    other columns of ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit_toxicity(docs, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            parts = [model.score(model.strongest(s)) for s in ta.slices(batch.column(1))]
            scores = np.concatenate(parts) if parts else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    return (docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
            .select("doc_id", (fold() == HELD_OUT).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def score_documents(spark: SparkSession, base: str) -> DataFrame:
    """Score all documents with the labels stored beside them."""
    return score_toxicity(read_table(spark, base, "documents"), read_table(spark, base, "labels"))


def keep_civil(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text scores as toxic; null and empty texts stay."""
    shared = docs.sparkSession.sparkContext.broadcast(fit_toxicity(docs, labels))
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            parts = [model.score(model.strongest(s)) < 0.5 for s in ta.slices(batch.column(at))]
            yield batch.filter(pa.array(np.concatenate(parts))) if parts else batch

    return docs.mapInArrow(run, docs.schema)
