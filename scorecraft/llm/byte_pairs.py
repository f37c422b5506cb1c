"""Byte-pair encoding and decoding with a public vocabulary file, exact to the `tokenizers` library.

Each word keeps a contiguous array of its parts and of the merge ranks between neighbours. The lowest
rank is found by a scan, its boundary is deleted and the two ranks beside it are refreshed. Words
recur, so their ids are remembered per Python worker; the memory for that is bounded.

Texts are lowered and split into words here, by this Python's Unicode tables. A text with characters
that these do not know is left to the library's own normaliser and splitter, whose tables may be newer.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from scorecraft.sources.tables import read_table

WORD_FILE = "word_bpe_49k.json"
LONG_WORD = 200
"""Parts from which a heap finds the lowest rank, because scans would take quadratic time."""
REMEMBERED_WORDS = 250_000
NO_RANK = 1 << 40


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class PairEncoder(dict):
    """Maps a normalised word to its token ids, as little-endian unsigned 32-bit bytes."""

    def __init__(self, path: str):
        super().__init__()
        self._path = path
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self.tokens = {i: t for t, i in vocab.items()}
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens |= {i: t for t, i in added.items()}
        self.special = {t: np.uint32(i).tobytes() for t, i in added.items()}
        self._specials = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")")
        chars = _byte_characters()
        self._inner = [vocab[c] for c in chars]
        self._last = [vocab[c + suffix] for c in chars]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self._ranks, self._merged = {}, []
        for rank, (a, b) in enumerate(pairs):
            self._ranks[vocab[a], vocab[b]] = rank
            self._merged.append(vocab[a + b])
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        # \s of the tokenizer's pattern covers Unicode white space but not the separators 1C to 1F.
        self._words = regex.compile(split["pattern"]["Regex"].replace(r"[^\s", r"[^\p{White_Space}"))

    def __missing__(self, word: str) -> bytes:
        if not word.isascii() and any(unicodedata.category(c) == "Cn" for c in word):
            raise KeyError(word)
        ids = self._word_ids(word)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if len(word) <= LONG_WORD:
            self[word] = ids
        return ids

    def _word_ids(self, word: str) -> bytes:
        raw = word.encode("utf-8")
        parts = [self._inner[b] for b in raw[:-1]]
        parts.append(self._last[raw[-1]])
        return np.array(self.merge(parts), dtype="<u4").tobytes()

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_file(self._path)

    def _words_by_library(self, piece: str) -> list[str]:
        plain = self._library.normalizer.normalize_str(piece)
        return [plain[a:b] for _, (a, b) in self._library.pre_tokenizer.pre_tokenize_str(plain)]

    def merge(self, parts: list[int]) -> list[int]:
        """Apply the merges of the vocabulary to ``parts``, lowest rank first and leftmost on a tie."""
        if len(parts) > LONG_WORD:
            return self._merge_long(parts)
        rank_of = self._ranks.get
        ranks = [rank_of(pair, NO_RANK) for pair in zip(parts, parts[1:])]
        while ranks:
            lowest = min(ranks)
            if lowest == NO_RANK:
                break
            i = ranks.index(lowest)
            parts[i] = self._merged[lowest]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank_of((parts[i - 1], parts[i]), NO_RANK)
            if i < len(ranks):
                ranks[i] = rank_of((parts[i], parts[i + 1]), NO_RANK)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(r, i) for i, pair in enumerate(zip(parts, parts[1:])) if (r := self._ranks.get(pair)) is not None]
        heapq.heapify(queue)
        while queue:
            rank, i = heapq.heappop(queue)
            j = after[i]
            if parts[i] < 0 or j >= n or self._ranks.get((parts[i], parts[j])) != rank:
                continue
            parts[i], parts[j], after[i] = self._merged[rank], -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (r := self._ranks.get((parts[a], parts[b]))) is not None:
                    heapq.heappush(queue, (r, a))
        return [p for p in parts if p >= 0]

    def encode(self, text: str) -> bytes:
        """Ids of a whole text; the vocabulary's special tokens are recognised where they stand."""
        out = []
        for piece in self._specials.split(text) if "<|" in text else (text,):
            if piece in self.special:
                out.append(self.special[piece])
                continue
            # Sigma at a word's end is lowered like any other, one character at a time.
            plain = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
            try:
                out.append(b"".join(map(self.__getitem__, self._words.findall(plain))))
            except KeyError:
                out.extend(map(self._word_ids, self._words_by_library(piece)))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """Token texts joined by blanks: the vocabulary names no decoder that would merge them."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=2)
def encoder(path: str) -> PairEncoder:
    return PairEncoder(path)


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """Columns doc_id, ids (little-endian unsigned 32-bit) of every text; a null text has no ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(path)
        for batch in batches:
            ids = [bpe.encode(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary")


def round_trip_digests(docs: DataFrame, path: str) -> DataFrame:
    """Encode and decode every text; return token counts and SHA-256 digests of ids and decoded text.

    A null or empty text has no tokens and the digests of the empty string. Repeated rows give
    repeated results, and other columns of ``docs`` are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(path)
        for batch in batches:
            counts, id_digests, text_digests = [], [], []
            for text in batch.column(1):
                ids = bpe.encode(text.as_py() or "")
                counts.append(len(ids) // 4)
                id_digests.append(hashlib.sha256(ids).hexdigest())
                text_digests.append(hashlib.sha256(bpe.decode(ids).encode("utf-8")).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(id_digests), pa.array(text_digests)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_documents(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document under the lower-casing word vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return round_trip_digests(read_table(spark, base, "documents"), f"{folder}/{WORD_FILE}")
