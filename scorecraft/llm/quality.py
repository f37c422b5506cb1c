"""Quality rules for texts: fixed rules first, then an isolation forest over rule statistics.

Random splits isolate unusual documents after few steps. The forest is grown on a bounded sample of
labelled documents. The same labels give the path lengths below which a document is rejected: one for
each rule that a document may break most, since a path of eight steps can be normal for one that
repeats a passage and not for one strewn with symbols.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.llm import textarrays as ta
from scorecraft.session import scratch_path
from scorecraft.sources.tables import read_table

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
FIT_ROWS = 20_000
"""Most labelled documents that the forest and its threshold are fitted on."""
TREES, TREE_ROWS, TREE_DEPTH = 200, 256, 10
KEEP_GOOD = 0.998
"""Share of the documents labelled good that the threshold must keep."""

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MEASURES = ["upper_share", "mark_share"]


def _per_doc(texts: ta.Texts, flags: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[texts.ends] - sums[texts.starts]


def _table(values: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(values)] = True
    return table


_SYMBOL, _UPPER = _table(SYMBOLS), _table(bytes(range(65, 91)))
_MARK = _table(b"!?.,;:\"'()[]{}=/\\-_~^`@+")


def _repeated_words(words: ta.Words, hashes: np.ndarray, width: int) -> np.ndarray:
    """Marks words in windows of ``width`` words that occur twice or more in their document."""
    marked = np.zeros(len(hashes) + 1, dtype=np.int64)
    n = len(hashes) - width + 1
    if n > 0:
        whole = np.flatnonzero(words.doc[:n] == words.doc[width - 1:])
        keys = ta.mix(ta.window_hashes(hashes, width)[whole] + words.doc[whole].astype(np.uint64))
        order = np.argsort(keys, kind="stable")
        same = keys[order][1:] == keys[order][:-1]
        hit = whole[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]] if len(order) else order
        np.add.at(marked, hit, 1)
        np.add.at(marked, hit + width, -1)
    return np.cumsum(marked)[:-1] > 0


def _duplicate_lines(texts: ta.Texts, words: ta.Words, sums: np.ndarray) -> np.ndarray:
    """Per document, lines with a word that equal an earlier line of it."""
    breaks = np.flatnonzero(texts.data == 10)
    full = np.flatnonzero(texts.ends > texts.starts)
    starts = np.sort(np.concatenate([texts.starts[full], breaks + 1]))
    starts = np.unique(starts[starts < len(texts.data)])
    if not len(starts):
        return np.zeros(len(texts.starts), dtype=np.int64)
    doc = full[np.searchsorted(texts.starts[full], starts, side="right") - 1]
    at = np.searchsorted(breaks, starts)
    ends = np.minimum(np.append(breaks, len(texts.data))[at], texts.ends[doc])
    first_word = np.searchsorted(words.starts, starts)
    has_word = np.append(words.starts, len(texts.data) + 1)[first_word] < ends
    starts, ends, doc = starts[has_word], ends[has_word], doc[has_word]
    keys = ta.mix(ta.span_hashes(sums, starts, ends) + doc.astype(np.uint64))
    _, firsts = np.unique(keys, return_index=True)
    again = np.ones(len(keys), dtype=bool)
    again[firsts] = False
    return np.bincount(doc[again], minlength=len(texts.starts))


def measure(texts: ta.Texts) -> dict[str, np.ndarray]:
    """The rule counts and measures of each document of a slice."""
    words = ta.words_of(texts)
    sums = ta.prefix_sums(texts.data)
    hashes = ta.span_hashes(sums, words.starts, words.ends)
    n_docs = len(texts.starts)
    count = lambda flags: np.bincount(words.doc[flags], minlength=n_docs)
    lead = (texts.data & 0xC0) != 0x80
    letters = np.maximum(_per_doc(texts, lead), 1)
    n_words = np.bincount(words.doc, minlength=n_docs)
    return {
        "n_words": n_words,
        "word_chars": _per_doc(texts, lead & ~ta.is_space(texts.data)),
        "n_symbols": _per_doc(texts, _SYMBOL[texts.data]),
        "n_dup_lines": _duplicate_lines(texts, words, sums),
        "n_repeat_words": count(_repeated_words(words, hashes, REPEAT_WINDOW)),
        "upper_share": _per_doc(texts, _UPPER[texts.data]) / letters,
        "mark_share": _per_doc(texts, _MARK[texts.data]) / np.maximum(n_words, 1),
    }


def rule_statistics(docs: DataFrame) -> DataFrame:
    """doc_id with the counts and measures of its whole text; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [measure(s) for s in ta.slices(batch.column(1))]
            columns = [np.concatenate([p[c] for p in parts]) if parts else [] for c in COUNTS + MEASURES]
            kinds = [pa.int64()] * len(COUNTS) + [pa.float64()] * len(MEASURES)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))], ["doc_id", *COUNTS, *MEASURES])

    schema = ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS), *(f"{c} double" for c in MEASURES)])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def features(stats: pd.DataFrame) -> np.ndarray:
    """Rates per word, so that length does not make a document unusual."""
    words = np.maximum(stats["n_words"].to_numpy(), 1)
    return np.column_stack([
        np.log1p(stats["n_symbols"] / words), stats["n_dup_lines"] / words, stats["n_repeat_words"] / words,
        np.minimum(stats["word_chars"] / words, 40), stats["upper_share"], np.log1p(stats["mark_share"])])


class IsolationForest:
    """Trees of random splits in arrays; ``path_length`` is the mean depth that isolates a row."""

    def __init__(self, rows: np.ndarray, seed: int = 7):
        rng = np.random.default_rng(seed)
        size = 2 ** (TREE_DEPTH + 1)
        self.feature = np.full((TREES, size), -1, dtype=np.int16)
        self.cut = np.zeros((TREES, size))
        self.depth = np.zeros((TREES, size))
        for t in range(TREES):
            chosen = rng.choice(len(rows), min(TREE_ROWS, len(rows)), replace=False)
            self._grow(t, 1, 0, rows[chosen], rng)

    def _grow(self, t: int, node: int, depth: int, rows: np.ndarray, rng: np.random.Generator) -> None:
        low, high = (rows.min(0), rows.max(0)) if len(rows) else (np.zeros(1), np.zeros(1))
        varied = np.flatnonzero(high > low)
        if depth == TREE_DEPTH or len(rows) < 2 or not len(varied):
            # Rows left together would take this many more steps on average.
            more = 2 * (np.log(len(rows) - 1) + 0.5772156649) - 2 * (len(rows) - 1) / len(rows) if len(rows) > 2 else len(rows) // 2
            self.depth[t, node] = depth + more
            return
        f = rng.choice(varied)
        self.feature[t, node], self.cut[t, node] = f, rng.uniform(low[f], high[f])
        left = rows[:, f] < self.cut[t, node]
        self._grow(t, 2 * node, depth + 1, rows[left], rng)
        self._grow(t, 2 * node + 1, depth + 1, rows[~left], rng)

    def path_length(self, rows: np.ndarray) -> np.ndarray:
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for feature, cut, depth in zip(self.feature, self.cut, self.depth):
            node = np.ones(len(rows), dtype=np.int64)
            for _ in range(TREE_DEPTH):
                f = feature[node]
                node = np.where(f < 0, node, 2 * node + (rows[every, f] >= cut[node]))
            total += depth[node]
        return total / len(self.feature)


class QualityModel:
    """An isolation forest with one calibrated path length per leading rule."""

    def __init__(self, rows: np.ndarray, good: np.ndarray):
        self.forest = IsolationForest(rows)
        self.usual = np.quantile(rows[good], 0.99, axis=0) + 1e-3
        lengths, leading = self.forest.path_length(rows), self.leading_rule(rows)
        self.shortest = np.full(rows.shape[1] + 1, -np.inf)
        spare = (1 - KEEP_GOOD) * good.sum() / len(self.shortest)
        for rule in range(len(self.shortest)):
            own = leading == rule
            cuts = np.unique(lengths[own & ~good]) + 1e-9
            lost = np.searchsorted(np.sort(lengths[own & good]), cuts)
            if (lost <= spare).any():
                self.shortest[rule] = cuts[lost <= spare].max()

    def leading_rule(self, rows: np.ndarray) -> np.ndarray:
        """The rule exceeded most against good documents; the last number if none is."""
        excess = rows / self.usual
        return np.where(excess.max(1) > 1, excess.argmax(1), rows.shape[1])

    def judge(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Path length of each row and whether it is long enough."""
        lengths = self.forest.path_length(rows)
        return lengths, lengths >= self.shortest[self.leading_rule(rows)]


def base_rules(n_words: F.Column, n_repeat_words: F.Column) -> F.Column:
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def fit_quality(stats: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Fit on at most FIT_ROWS labelled documents that pass the fixed rules, chosen by hash.

    Labels other than 0 and 1 are left out. Without good documents there is nothing to calibrate on.
    """
    known = labels.where("quality in (0, 1)").select("doc_id", "quality")
    sample = (stats.where(~F.col("base_failed")).join(known, "doc_id")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ROWS).toPandas())
    good = (sample["quality"] == 1).to_numpy()
    return QualityModel(features(sample), good) if good.any() else None


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rule counts of every document, whether the fixed rules reject it, and whether it is kept.

    Empty and null texts have no words and are rejected. With no usable labels the fixed rules
    decide alone. Repeated rows are judged alike; other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "rule-statistics")
    rule_statistics(docs).write.parquet(path)
    stats = spark.read.parquet(path).withColumn("base_failed", base_rules(F.col("n_words"), F.col("n_repeat_words")))
    model = fit_quality(stats, labels)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths, passed = model.judge(features(batch)) if model else (np.nan, True)
            yield batch[["doc_id", *COUNTS, "base_failed"]].assign(
                kept=~batch["base_failed"] & passed, path_length=lengths)

    counts = ", ".join(f"{c} long" for c in COUNTS)
    return stats.mapInPandas(run, f"doc_id long, {counts}, base_failed boolean, kept boolean, path_length double")


def filter_documents(spark: SparkSession, base: str) -> DataFrame:
    """Judge the quality of all documents with the labels stored beside them."""
    return judge_quality(read_table(spark, base, "documents"), read_table(spark, base, "labels"))
