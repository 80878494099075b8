"""Pack tokenized documents into training sequences of a fixed length with little padding.

Every document becomes its token ids and one end-of-text id. Lengths are packed by harmonic classes:

* Full sequences are cut off first. What remains of a document falls into class k, the pieces of which
  fill a k-th of a sequence, and every sequence of class k takes exactly k pieces.
* A remainder that would waste more than 1/64 of a sequence in its class is first cut to the next
  smaller class size, so waste stays small for any distribution of lengths.
* Pieces below 1/32 of a sequence, and those of classes left incomplete at the end of a partition, are
  laid end to end and cut where a sequence is full.

Each partition fills its own sequences, so tasks never wait for each other and nothing is shuffled.
Only the last sequence of a partition is shorter than the rest of its content demands. A sequence id
holds the partition number and a count, so a task that runs again gives the same ids for the same rows.

Null and empty texts become the end-of-text id alone.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEQUENCE_TOKENS = 2048
END_ID = 1
CLASSES = 32
MAX_WASTE = 64  # a class may waste one part in so many of a sequence
BATCH_PIECES = 2000
# How the byte-level tokenizer splits text before merging, but for white space.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
TWO_SPACES = re.compile(r"\s\s")


def token_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """The byte strings of a byte-level vocabulary, whose file writes each byte as a printable character."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + n): byte for n, byte in enumerate(others)}
    return {bytes(map(byte_of.__getitem__, piece)): rank for piece, rank in vocabulary.items()}


class TextTokenizer:
    """Byte-level BPE of whole texts.

    Takes the text of a ``tokenizers`` file whose ids follow the order of its merges, and gives the same ids as that
    library without special tokens, several times faster.
    """

    def __init__(self, file: str):
        model = json.loads(file)
        special = {token["content"] for token in model["added_tokens"]}
        ranks = token_ranks({piece: rank for piece, rank in model["model"]["vocab"].items() if piece not in special})

        def encoder(pattern: str) -> Callable[[str], list[int]]:
            bpe = tiktoken.Encoding("vocabulary", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
            return bpe.encode_ordinary

        self.simple, self.full = encoder(WORDS + r"|\s+"), encoder(WORDS + r"|\s+(?!\S)|\s+")

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        # The look-ahead matters only after two white-space characters, and slows the split down.
        encode = self.full if TWO_SPACES.search(text) else self.simple
        return np.array(encode(text), "<u4").tobytes()


def piece_lengths(size: int, capacity: int = SEQUENCE_TOKENS) -> Iterator[tuple[int, int]]:
    """Cut a document of ``size`` tokens into (class, length); class 0 marks small pieces."""
    while size:
        parts = capacity // size or 1
        if parts >= CLASSES:
            yield 0, size
            return
        length = min(size, capacity)
        if (capacity - parts * length) * MAX_WASTE > capacity:
            parts += 1
            length = capacity // parts
        if parts >= CLASSES:
            yield 0, size
            return
        yield parts, length
        size -= length


PIECE = T.StructType([
    T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()),
    T.StructField("ids", T.BinaryType()),
    T.StructField("doc_tokens", T.LongType()),
    T.StructField("sequence_id", T.LongType()),
    T.StructField("offset", T.LongType()),
])


class Packer:
    """Fills the sequences of one partition; pieces come out as soon as their sequence is full."""

    def __init__(self, partition: int, capacity: int = SEQUENCE_TOKENS):
        self.next_id = partition << 33
        self.capacity = capacity
        self.bins = defaultdict(list)  # class: pieces (key, start, ids, document length)
        self.tail, self.tail_size = [], 0
        self.ready: list[tuple] = []

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for key, start, ids, total in pieces:
            self.ready.append((key, start, len(ids) // 4, ids, total, self.next_id, offset))
            offset += len(ids) // 4
        self.next_id += 1

    def append(self, key, start: int, ids: bytes, total: int) -> None:
        """Lay a piece at the end of the shared tail and cut it where a sequence is full."""
        while ids:
            room = self.capacity - self.tail_size
            head, ids = ids[: 4 * room], ids[4 * room :]
            self.tail.append((key, start, head, total))
            self.tail_size += len(head) // 4
            start += len(head) // 4
            if self.tail_size == self.capacity:
                self.close(self.tail)
                self.tail, self.tail_size = [], 0

    def add(self, key, ids: bytes) -> None:
        total, start = len(ids) // 4, 0
        for parts, length in piece_lengths(total, self.capacity):
            piece = (key, start, ids[4 * start : 4 * (start + length)], total)
            start += length
            if not parts:
                self.append(*piece)
                continue
            self.bins[parts].append(piece)
            if len(self.bins[parts]) == parts:
                self.close(self.bins.pop(parts))

    def finish(self) -> None:
        for parts in sorted(self.bins):
            for piece in self.bins[parts]:
                self.append(*piece)
        if self.tail:
            self.close(self.tail)


def pack_documents(
    df: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """One row per piece: document id, ``start`` in the document, ``length``, ``ids`` (little-endian unsigned
    32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence."""
    rows = df.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    schema = T.StructType([rows.schema["key"], *PIECE.fields])
    file = df.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = TextTokenizer(file.value), np.array([END_ID], "<u4").tobytes()
        packer = Packer(TaskContext.get().partitionId(), capacity)

        def packed(least: int) -> Iterator[pa.RecordBatch]:
            while len(packer.ready) >= least and packer.ready:
                taken, packer.ready = packer.ready[:BATCH_PIECES], packer.ready[BATCH_PIECES:]
                columns = [pa.array(column, kind) for column, kind in zip(zip(*taken, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

        for batch in batches:
            kinds = [batch.column(0).type, *[pa.int64()] * 2, pa.binary(), *[pa.int64()] * 3]
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                packer.add(key, tokenizer.encode(text or "") + end)
                yield from packed(BATCH_PIECES)
        packer.finish()
        yield from packed(1)

    return rows.mapInArrow(pack, schema).withColumnRenamed("key", id_col)


def packing_report(df: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces with a CRC-32 in place of their token ids."""
    return pack_documents(df, tokenizer_path, id_col, text_col).select(
        id_col, "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
