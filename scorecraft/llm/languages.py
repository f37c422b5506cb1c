"""Language of every word and text, by a linear-chain conditional random field.

Words are described by their beginnings, endings, letter groups and, as a lexicon, by themselves. The
transitions between word languages are learned too, from texts joined out of passages in several
languages, so that text which switches language is labelled word by word by forward-backward.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorecraft.llm import textarrays as ta
from scorecraft.sources.tables import read_table

FOLDS, HELD_OUT = 4, 2
FIT_DOCS = 600
"""Most documents of each language that the field is trained on."""
FIT_WORDS = 320
"""Most words taken from each of them, from a place that its id decides."""
PASSAGE, CHAIN = 16, 64
"""Words of one document in a row, and words in a training chain."""
BUCKETS = 1 << 16
STEPS, BATCH, RATE, SHRINK = 250, 128, 0.3, 1e-6
LONGEST_CHAIN = 512
"""Longer texts are labelled in chains of this many words."""
UNDETERMINED = "und"


def word_features(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Weight rows of each word: the word, beginnings, endings and letter groups of 1 to 4 bytes."""
    length = ends - starts
    spans = [(starts, ends)]
    for k in (1, 2, 3, 4):
        spans += [(starts, starts + np.minimum(k, length)), (ends - np.minimum(k, length), ends)]
    for at in (1, 3, 5):
        low = np.minimum(starts + at, ends)
        spans.append((low, np.minimum(low + 3, ends)))
    columns = [((ta.span_hashes(sums, a, b) + np.uint64(kind)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)
               for kind, (a, b) in enumerate(spans)]
    return np.stack(columns, axis=1).astype(np.int64)


def letter_words(texts: ta.Texts) -> tuple[np.ndarray, ta.Words]:
    """Lower-case bytes of a slice and its words that hold a letter, without signs around them."""
    data = ta.lower_latin(texts.data)
    words = ta.trimmed(ta.words_of(texts), ta.is_letter(data))
    before = np.concatenate([[0], np.cumsum(ta.letter_starts(data))])
    lettered = before[words.ends] > before[words.starts]
    return data, ta.Words(*(x[lettered] for x in words))


def _normalised(x: np.ndarray) -> np.ndarray:
    return x / x.sum(-1, keepdims=True)


class LanguageField:
    """A conditional random field with hashed word features and learned transitions."""

    def __init__(self, languages: list[str]):
        self.languages = languages
        self.weights = np.zeros((BUCKETS, len(languages)), dtype=np.float32)
        self.transitions = np.zeros((len(languages), len(languages)))

    def train(self, features: np.ndarray, labels: np.ndarray, seed: int = 5) -> None:
        """Maximise the likelihood of the labels over chains of CHAIN words by AdaGrad steps.

        ``features`` has the rows of PASSAGE-word passages in order, ``labels`` one label a passage.
        """
        rng = np.random.default_rng(seed)
        k, per_chain = len(self.languages), CHAIN // PASSAGE
        seen_w, seen_t = np.full(self.weights.shape, 1e-2), np.full(self.transitions.shape, 1e-2)
        passages = features.reshape(len(labels), PASSAGE, -1)
        for _ in range(STEPS):
            chosen = rng.integers(0, len(labels), (BATCH, per_chain))
            # Half of the boundaries stay within a language, so that switches remain rare.
            for j in range(1, per_chain):
                stay = rng.random(BATCH) < 0.5
                chosen[stay, j] = chosen[stay, j - 1]
            x = passages[chosen].reshape(BATCH, CHAIN, -1)
            y = np.repeat(labels[chosen], PASSAGE, axis=1)
            gamma, pairs = self._marginals(self.weights[x].sum(2, dtype=np.float64))
            truth = np.eye(k)[y]
            slope_w = np.zeros(self.weights.shape)
            wrong = (gamma - truth).reshape(-1, 1, k)
            np.add.at(slope_w, x.reshape(-1, x.shape[2]), np.broadcast_to(wrong, (len(wrong), x.shape[2], k)))
            slope_t = pairs - np.einsum("bti,btj->ij", truth[:, :-1], truth[:, 1:])
            slope_w = slope_w / BATCH + SHRINK * self.weights
            slope_t = slope_t / BATCH + SHRINK * self.transitions
            seen_w += slope_w ** 2
            seen_t += slope_t ** 2
            self.weights -= (RATE * slope_w / np.sqrt(seen_w)).astype(np.float32)
            self.transitions -= RATE * slope_t / np.sqrt(seen_t)

    def _marginals(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Label probabilities of every word of equal chains, and expected transitions."""
        emit = np.exp(scores - scores.max(-1, keepdims=True))
        move = np.exp(self.transitions - self.transitions.max())
        ahead, back = np.empty_like(emit), np.ones_like(emit)
        ahead[:, 0] = _normalised(emit[:, 0])
        for t in range(1, emit.shape[1]):
            ahead[:, t] = _normalised(ahead[:, t - 1] @ move * emit[:, t])
        for t in range(emit.shape[1] - 2, -1, -1):
            back[:, t] = _normalised((back[:, t + 1] * emit[:, t + 1]) @ move.T)
        joint = ahead[:, :-1, :, None] * move * (emit * back)[:, 1:, None, :]
        return _normalised(ahead * back), (joint / joint.sum((2, 3), keepdims=True)).sum((0, 1))

    def label_words(self, scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Label probabilities of the words of chains that lie one after another in ``scores``."""
        emit = np.exp(scores - scores.max(-1, keepdims=True))
        move = np.exp(self.transitions - self.transitions.max())
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        ahead, back = emit.copy(), np.ones_like(emit)
        active = [int(np.count_nonzero(lengths > t)) for t in range(int(lengths[0]))] if len(lengths) else []
        for t, n in enumerate(active):
            at = starts[:n] + t
            ahead[at] = _normalised((ahead[at - 1] @ move if t else 1.0) * emit[at])
        for t in range(len(active) - 1, 0, -1):
            at = starts[:active[t]] + t
            back[at - 1] = _normalised((back[at] * emit[at]) @ move.T)
        return _normalised(ahead * back)

    def label_texts(self, texts: ta.Texts) -> tuple[np.ndarray, np.ndarray]:
        """Expected number of words in each language for every text, and its number of words."""
        data, words = letter_words(texts)
        total = np.zeros((len(texts.starts), len(self.languages)))
        if not len(words.doc):
            return total, np.zeros(len(total), dtype=np.int64)
        sums = ta.prefix_sums(data)
        _, first, same = np.unique(ta.span_hashes(sums, words.starts, words.ends), return_index=True, return_inverse=True)
        scores = self.weights[word_features(sums, words.starts[first], words.ends[first])].sum(1, dtype=np.float64)[same]
        place = np.arange(len(words.doc)) - np.searchsorted(words.doc, words.doc)
        starts = np.flatnonzero(place % LONGEST_CHAIN == 0)
        chance = self.label_words(scores, starts, np.diff(np.append(starts, len(place))))
        for k in range(len(self.languages)):
            total[:, k] = np.bincount(words.doc, chance[:, k], minlength=len(total))
        return total, np.bincount(words.doc, minlength=len(total))


def fold(doc_id: str = "doc_id") -> F.Column:
    return F.crc32(F.col(doc_id).cast("string")) % FOLDS


def fit_languages(docs: DataFrame) -> LanguageField:
    """Train on up to FIT_DOCS documents of each language outside the held-out fold, chosen by hash."""
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = (docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & (fold() != HELD_OUT))
              .select("doc_id", "lang", rank.alias("place")).where(F.col("place") <= FIT_DOCS).drop("place"))
    # At most FIT_DOCS short rows for each language, so every task can hold them.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "lang")

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, kept, owners = batch.column(0).to_pylist(), [], []
            for s in ta.slices(batch.column(1)):
                data, words = letter_words(s)
                if not len(words.doc):
                    continue
                rows = word_features(ta.prefix_sums(data), words.starts, words.ends).astype(np.uint16)
                for doc in np.unique(words.doc).tolist():
                    a, b = np.searchsorted(words.doc, [doc, doc + 1])
                    a += (ids[s.first + doc] * 7919) % max(1, b - a - FIT_WORDS + 1)
                    own = rows[a:min(b, a + FIT_WORDS)]
                    own = np.resize(own, (-(-len(own) // PASSAGE) * PASSAGE, own.shape[1]))
                    kept.append(own.tobytes())
                    owners.append(s.first + doc)
            yield pa.RecordBatch.from_arrays(
                [batch.column(2).take(pa.array(owners, pa.int64())), pa.array(kept, pa.binary())], ["lang", "rows"])

    found = sample.mapInArrow(passages, "lang string, rows binary").toPandas().sort_values(["lang", "rows"])
    languages = sorted(found["lang"].unique())
    field = LanguageField(languages)
    if len(languages) > 1:
        width = len(word_features(np.zeros(2, np.uint64), np.zeros(1, int), np.ones(1, int))[0])
        blocks = [np.frombuffer(r, dtype=np.uint16).reshape(-1, width) for r in found["rows"]]
        labels = np.repeat([languages.index(x) for x in found["lang"]], [len(b) // PASSAGE for b in blocks])
        field.train(np.concatenate(blocks).astype(np.int64), labels)
    return field


def label_languages(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, the language most words are in, and the share of words expected in it.

    A text without letters, or any text when no language could be learned, is ``und`` with score 0.
    Ties go to the language first in alphabetical order. Repeated rows are labelled alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit_languages(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = shared.value
        names = np.array([*field.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            chosen, scores = [], []
            for s in ta.slices(batch.column(1)):
                if not field.languages:
                    chosen.append(np.full(len(s.starts), -1))
                    scores.append(np.zeros(len(s.starts)))
                    continue
                total, n = field.label_texts(s)
                chosen.append(np.where(n > 0, total.argmax(1), -1))
                scores.append(np.minimum(total.max(1) / np.maximum(n, 1), 1.0))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[np.concatenate(chosen)] if chosen else [], pa.string()),
                 pa.array(np.concatenate(scores) if scores else [], pa.float64())], ["doc_id", "lang_pred", "score"])

    return (docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
            .select("doc_id", (fold() == HELD_OUT).alias("held_out"), "lang_pred", "score"))


def identify_documents(spark: SparkSession, base: str) -> DataFrame:
    """Predict the language of all documents."""
    return label_languages(read_table(spark, base, "documents"))
