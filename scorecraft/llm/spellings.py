"""Spelling variants: every rare word's most frequent neighbour at one edit, over a whole corpus.

Words are arranged in a trie by how often letters of successive groups occur in them. One edit adds at
most one letter to one group and takes at most one from another, so a depth-first search that may spend
one surplus and one deficit reaches the leaves of all neighbours. Words of those leaves are verified.

The top levels of the trie divide it into subtrees, each searched in a task of its own. A word is sent to
every subtree that its budget can reach, with what is left of the budget.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecraft.llm import textarrays as ta
from scorecraft.session import scratch_path, stored

GROUPS = ["e", "t", "n", "i", "a", "r", "h", "o", "u", "s", "c", "l", "d", "g", "bp", "mw", "fvy", "jkqxz"]
"""Letters counted at each level of the trie; a last level counts all others."""
LEVELS = len(GROUPS) + 1

SHORTEST = 6
FEWEST = 5
"""Code points and occurrences from which a word is compared."""
FORM_FACTOR = 5
"""How many times as frequent as a word its form must be."""
HELD_WORDS = 500_000
"""Different words a task counts before it passes them on."""
SUBTREE_WORDS = 60_000
"""Words from which a subtree is divided further."""

UNSPENT, SURPLUS, BOTH = 0, 1, 2
"""What a search has spent: nothing, one more letter, or one more and one less (a replaced letter)."""

_RUN = re.compile("[A-Za-zÀ-ÿ]{%d,}" % SHORTEST)
_CAPITAL = re.compile("[A-Z]")
_GROUP = np.full(256, LEVELS - 1, dtype=np.int64)
for _level, _letters in enumerate(GROUPS):
    _GROUP[[ord(c) for c in _letters]] = _level
# Weights whose sums over a word's letters name its subtree: one more letter adds its group's weight.
_WEIGHTS = np.random.default_rng(20240131).integers(1, 1 << 63, LEVELS, dtype=np.uint64)


def _lower(run: str) -> str:
    return run.lower() if run.isascii() else _CAPITAL.sub(lambda m: m[0].lower(), run)


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) of all words of at least SHORTEST letters and FEWEST occurrences."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        rows = lambda: pa.RecordBatch.from_arrays([pa.array(map(_lower, held), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in batch.column(0):
                held.update(_RUN.findall(text.as_py() or ""))
                if len(held) > HELD_WORDS:
                    yield rows()
                    held.clear()
        if held:
            yield rows()

    return (docs.select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= FEWEST))


def letter_counts(words: list[str]) -> np.ndarray:
    """Letters of each group in each word."""
    letters = np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8)
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    return np.bincount(owner * LEVELS + _GROUP[letters], minlength=len(words) * LEVELS).reshape(-1, LEVELS)


def _routes(words: DataFrame, depth: int, reach: bool) -> DataFrame:
    """(subtree, spent, word, n): each word in its own subtree and, if asked, in all that it can reach."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = letter_counts(batch.column(0).to_pylist())
            own = (counts[:, :depth].astype(np.uint64) * _WEIGHTS[:depth]).sum(1, dtype=np.uint64)
            every = np.arange(batch.num_rows)
            routes = [(own, UNSPENT, every)]
            for more in range(depth) if reach else ():
                routes.append((own + _WEIGHTS[more], SURPLUS, every))
                for less in range(more + 1, depth):
                    some = np.flatnonzero(counts[:, less])
                    routes.append((own[some] + _WEIGHTS[more] - _WEIGHTS[less], BOTH, some))
            for subtree, spent, rows in routes:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(subtree.view(np.int64)), pa.array(np.full(len(rows), spent, np.int32)), *(c.take(pa.array(rows)) for c in batch.columns)],
                    ["subtree", "spent", "word", "n"])

    return words.select("word", "n").mapInArrow(send, "subtree long, spent int, word string, n long")


def _trie(vectors: list[list[int]]) -> dict:
    """Nested maps from count to child; a leaf is the index of its vector."""
    root: dict = {}
    for leaf, vector in enumerate(vectors):
        node = root
        for count in vector[:-1]:
            node = node.setdefault(count, {})
        node[vector[-1]] = leaf
    return root


def reachable_leaves(root: dict, vector: list[int], spent: int) -> Iterator[tuple[int, int]]:
    """(leaf, spent) of all vectors that ``vector`` becomes with the rest of its budget, depth first.

    The surplus comes before the deficit, so that of two words of one length only one finds the other.
    """
    stack = [(root, 0, spent)]
    while stack:
        node, level, spent = stack.pop()
        if level == len(vector):
            yield node, spent
            continue
        count = vector[level]
        level += 1
        if count in node:
            stack.append((node[count], level, spent))
        if spent == UNSPENT and count + 1 in node:
            stack.append((node[count + 1], level, SURPLUS))
        elif spent == SURPLUS and count - 1 in node:
            stack.append((node[count - 1], level, BOTH))


class _Spelt:
    """Words as one run of bytes, of which any span can be hashed."""

    def __init__(self, words: list[str]):
        self.length = np.array([len(w) for w in words], dtype=np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.sums = ta.prefix_sums(np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8))

    def hashes(self, word: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return ta.span_hashes(self.sums, self.start[word] + first, self.start[word] + last)


def one_edit_apart(spelt: _Spelt, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words ``a`` become ``b``, as long or one longer, by one replaced or inserted letter."""
    low, high = np.zeros(len(a), np.int64), spelt.length[a].copy()
    while (low < high).any():  # bisection for the length of the common beginning
        middle = (low + high + 1) // 2
        zero = np.zeros(len(a), np.int64)
        same = spelt.hashes(a, zero, middle) == spelt.hashes(b, zero, middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    longer = spelt.length[b] - spelt.length[a]
    rest = np.minimum(low + 1 - longer, spelt.length[a])
    equal = (longer == 0) & (low == spelt.length[a])
    return ~equal & (spelt.hashes(a, rest, spelt.length[a]) == spelt.hashes(b, low + 1 - equal, spelt.length[b]))


def _leaf_pairs(spelt: _Spelt, leaf: np.ndarray, query: np.ndarray, target: np.ndarray, longer: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a word of its target leaf that share their first or their last half.

    One edit leaves one half of the shorter word whole, so no other words of a leaf need a comparison.
    """
    members = np.flatnonzero(leaf >= 0)
    found = []
    for side in (0, 1):
        def key(word: np.ndarray, half: np.ndarray, place: np.ndarray) -> np.ndarray:
            first = np.zeros(len(word), np.int64) if side == 0 else spelt.length[word] - half
            return ta.mix(spelt.hashes(word, first, first + half) + place.astype(np.uint64) * _WEIGHTS[0])

        keys = key(members, (spelt.length[members] - longer) // 2, leaf[members])
        order = np.argsort(keys)
        keys = keys[order]
        asked = key(query, spelt.length[query] // 2, target)
        first, last = np.searchsorted(keys, asked), np.searchsorted(keys, asked, side="right")
        n = last - first
        a = np.repeat(query, n)
        b = members[order[np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())]]
        if side:  # those that share the first half too were found by it
            half, zero = spelt.length[a] // 2, np.zeros(len(a), np.int64)
            new = spelt.hashes(a, zero, half) != spelt.hashes(b, zero, half)
            a, b = a[new], b[new]
        found.append((a, b))
    return tuple(np.concatenate(c) for c in zip(*found))


def _searched(depth: int) -> Callable[[pa.Table], pa.Table]:
    """Searches one subtree: near words of each word in it, counted, and the most frequent of them."""

    def search(table: pa.Table) -> pa.Table:
        words, n = table["word"].to_pylist(), table["n"].to_numpy()
        spent = table["spent"].to_numpy()
        spelt = _Spelt(words)
        tails = np.column_stack([spent, letter_counts(words)[:, depth:]])
        kinds, kind = np.unique(tails, axis=0, return_inverse=True)
        kind = kind.ravel()
        vectors = kinds.tolist()
        own = [v[1:] for v in vectors if v[0] == UNSPENT]  # sorted first, so kinds and leaves agree
        leaf = np.where(spent == UNSPENT, kind, -1)
        trie = _trie(own)
        hits = np.array([(k, target, after) for k, (before, *vector) in enumerate(vectors) if own
                         for target, after in reachable_leaves(trie, vector, before)], dtype=np.int64).reshape(-1, 3)
        by_kind = np.argsort(kind, kind="stable")
        firsts = np.searchsorted(kind[by_kind], np.arange(len(kinds) + 1))
        near = []
        for after in (UNSPENT, SURPLUS, BOTH):
            some = hits[hits[:, 2] == after]
            sizes = firsts[some[:, 0] + 1] - firsts[some[:, 0]]
            query = by_kind[np.repeat(firsts[some[:, 0]] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]
            a, b = _leaf_pairs(spelt, leaf, query, np.repeat(some[:, 1], sizes), int(after == SURPLUS))
            if after == UNSPENT:  # words of one leaf find each other twice
                a, b = a[a < b], b[a < b]
            close = one_edit_apart(spelt, a, b)
            near += [(a[close], b[close]), (b[close], a[close])]
        word, other = (np.concatenate(c) for c in zip(*near))
        # Most frequent neighbour first, and of equally frequent ones the first in code-point order.
        place = np.empty(len(words), np.int64)
        place[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
        order = np.lexsort((place[other], -n[other], word))
        word, other = word[order], other[order]
        at = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]])) if len(word) else np.zeros(0, np.int64)
        pick = lambda rows: pa.array([words[k] for k in rows], pa.string())
        return pa.table({"word": pick(word[at]), "n_near": np.diff(np.append(at, len(word))),
                         "best_n": n[other[at]], "best": pick(other[at])})

    return search


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best, best_n) of every word of (word, n) with another one edit away."""
    depth = 2
    while depth < LEVELS - 1:
        largest = _routes(words, depth, False).groupBy("subtree").count().agg(F.max("count")).first()[0] or 0
        if largest <= SUBTREE_WORDS:
            break
        depth += 1
    parts = _routes(words, depth, True).groupBy("subtree").applyInArrow(
        _searched(depth), "word string, n_near long, best_n long, best string")
    best = F.min(F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("word")))
    return (parts.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("top"))
            .select("word", "n_near", F.col("top.word").alias("best"), (-F.col("top.n")).alias("best_n")))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``form`` from word to word ends.

    Each round doubles the links followed. A form is FORM_FACTOR times as frequent as its word, so no
    chain is long and none returns to where it began.
    """
    spark, root, step = forms.sparkSession, scratch_path(forms.sparkSession, "forms"), 0
    now = forms.select("word", F.col("form").alias("root"))
    while True:
        now.write.parquet(f"{root}/{step}")
        now = spark.read.parquet(f"{root}/{step}")
        onward = now.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if now.join(onward, "root", "left_semi").isEmpty():
            return now
        now = now.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        step += 1


def group_spellings(docs: DataFrame) -> DataFrame:
    """Every compared word with its form, the root that forms lead to, and its number of near words.

    A word's form is its most frequent near word, the first in code-point order of several, if it is
    FORM_FACTOR times as frequent; else null. Null and empty texts have no words, repeated rows count again, and other columns are ignored.
    """
    words = stored(count_words(docs))
    is_form = F.col("best_n") >= FORM_FACTOR * F.col("n")
    found = stored(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best")).alias("form"), F.when(is_form, F.col("best_n")).alias("form_n")))
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
