"""Packing tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full-length pieces, the first of which may be shorter;
all others stay whole. Pieces go to the open sequence with the least room that still holds them. A
fixed number of sequences is open at a time: a bitset keyed by free space finds the best one, and the
fullest is closed when a new one is needed, so memory does not depend on the corpus.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scorecraft.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
OPEN_SEQUENCES = 1024
ROUND_ROWS = 2000
"""Pieces that a packer takes longest first; then the next round follows into the same open sequences."""
ROWS_PER_PACKER = 40_000
"""Documents that one task packs: enough to fill sequences well, few enough for even tasks."""

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class OpenSequences:
    """Bounded-space best fit: place lengths one by one, get the sequence number and offset."""

    def __init__(self, capacity: int = SEQUENCE_TOKENS, limit: int = OPEN_SEQUENCES):
        self.capacity, self.limit = capacity, limit
        self.begun = self.n_open = self._free = 0
        self._by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def place(self, length: int) -> tuple[int, int]:
        fitting = self._free >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(room)
        else:
            if self.n_open == self.limit:
                self._take((self._free & -self._free).bit_length() - 1)
            room, sequence = self.capacity, self.begun
            self.begun += 1
        left = room - length
        if left:
            self._by_room[left].append(sequence)
            self._free |= 1 << left
            self.n_open += 1
        return sequence, self.capacity - room

    def _take(self, room: int) -> int:
        bins = self._by_room[room]
        sequence = bins.pop()
        if not bins:
            self._free ^= 1 << room
        self.n_open -= 1
        return sequence


class TextTokenizer:
    """Token ids of the vocabulary file; `tiktoken` applies its merges, being much faster."""

    def __init__(self, path: str):
        self._exact = Tokenizer.from_file(path)
        vocab = self._exact.get_vocab(with_added_tokens=False)
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in vocab.items()}
        special = {t.content: i for i, t in self._exact.get_added_tokens_decoder().items()}
        self._fast = tiktoken.Encoding("texts", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: str) -> np.ndarray:
        try:
            return self._fast.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False)
        except ValueError:  # its pattern engine gives up on extremely long runs of white space
            return np.array(self._exact.encode(text, add_special_tokens=False).ids, dtype="<u4")


@lru_cache(maxsize=2)
def tokenizer(path: str) -> TextTokenizer:
    return TextTokenizer(path)


def cut(length: int, capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document: whole if it fits, else full ones behind a shorter."""
    first = length % capacity or capacity
    return [(0, first)] + [(s, capacity) for s in range(first, length, capacity)]


def document_pieces(docs: DataFrame, path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise every text, end it with the separator id and cut it; a null text is an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tok = tokenizer(path)
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(tok.ids(text.as_py() or ""), np.uint32(END_OF_TEXT)).astype("<u4")
                rows += [(doc_id, k, start, n, zlib.crc32(ids[start:start + n].tobytes()))
                         for k, (start, n) in enumerate(cut(len(ids), capacity))]
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 5, kinds)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def pack_pieces(pieces: DataFrame, rows: int, capacity: int = SEQUENCE_TOKENS,
                open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Add sequence_id and offset to about ``rows`` rows with a ``length`` of at most ``capacity``.

    Rows are dealt over tasks by hash and sorted there, so a repeated task packs alike. Sorting by
    rounds, not as a whole, keeps short pieces at hand for the gaps that long ones leave.
    """
    packers = max(1, -(-rows // ROWS_PER_PACKER))
    rounds = max(1, -(-rows // (packers * ROUND_ROWS)))
    names = pieces.columns

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, base = OpenSequences(capacity, open_sequences), None
        for batch in batches:
            if base is None and batch.num_rows:
                base = batch.column("packer")[0].as_py() << 40
            placed = [sequences.place(n) for n in batch.column("length").to_pylist()]
            ids, offsets = zip(*placed) if placed else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(n) for n in names]
                + [pa.array([base + s for s in ids], pa.int64()), pa.array(offsets, pa.int64())],
                [*names, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = (pieces.repartition(packers, "doc_id", "piece").withColumn("packer", F.spark_partition_id())
             .sortWithinPartitions(F.pmod(F.xxhash64("doc_id", "piece"), F.lit(rounds)), F.desc("length"),
                                   "doc_id", "piece", "ids_crc32"))
    return dealt.mapInArrow(run, f"{schema}, sequence_id long, offset long")


def pack_texts(docs: DataFrame, path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of each document with its place in a packed sequence.

    An empty or null text still takes one token, its separator. Repeated rows are packed once each.
    """
    return pack_pieces(document_pieces(docs, path, capacity), docs.select("doc_id").count(), capacity)


def pack_documents(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_texts(read_table(spark, base, "documents"), f"{folder}/{VOCABULARY_FILE}")
