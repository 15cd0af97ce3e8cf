"""Packs token sequences of one length so that every sequence costs about the same to train on.

A document of ``n`` tokens in a sequence costs ``n + n * n / QUADRATIC`` (the linear layers and the
attention, which stays inside the document). Full-length pieces of long documents fill sequences
alone. The other pieces, longest first, go to the sequence of the lowest cost that has room for
them. A piece that fits nowhere is cut over the sequences with the most room. Each task packs the
rows that it reads, in groups of bounded size, so nothing is shuffled and no group grows with the
data. The last sequence of a group is cut into sequences whose lengths are powers of two, which
need no padding.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from eventide.llm.token_files import word_encoder

LENGTH = 2048
GROUP_TOKENS = 1 << 21
#: Tokens at which a document's attention costs as much as its linear layers.
QUADRATIC = 4096
PIECE_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                "sequence_id long, offset long")

Piece = tuple[int, int, int]  # document's place in the group, first token, tokens


def pack(lengths: list[int], size: int = LENGTH) -> list[list[Piece]]:
    """Sequences of pieces that hold every token of documents of these lengths once.

    All sequences are full, but for the last ones, whose lengths are powers of two.
    """
    sequences: list[list[Piece]] = []
    rest: list[Piece] = []
    for doc, length in enumerate(lengths):
        whole = length - length % size
        sequences += [[(doc, start, size)] for start in range(0, whole, size)]
        if length > whole:
            rest.append((doc, whole, length - whole))
    rest.sort(key=lambda piece: -piece[2])
    total = sum(piece[2] for piece in rest)
    count = -(-total // size)
    if not count:
        return sequences
    room = np.full(count, size)
    room[-1] = total - size * (count - 1)  # so that the room is just the number of tokens
    cost = np.zeros(count)
    packed: list[list[Piece]] = [[] for _ in range(count)]

    def put(at: int, doc: int, start: int, length: int) -> None:
        packed[at].append((doc, start, length))
        room[at] -= length
        cost[at] += length + length * length / QUADRATIC

    for doc, start, length in rest:
        fits = np.flatnonzero(room >= length)
        while length and not len(fits):
            at = int(np.argmax(room))
            taken = int(room[at])
            put(at, doc, start, taken)
            start, length = start + taken, length - taken
            fits = np.flatnonzero(room >= length)
        if length:
            put(int(fits[np.argmin(cost[fits])]), doc, start, length)
    last = packed.pop()
    return sequences + packed + _powers_of_two(last)


def _powers_of_two(pieces: list[Piece]) -> list[list[Piece]]:
    """Cuts a sequence into ones whose lengths are the binary digits of its own."""
    sequences = []
    left = sum(piece[2] for piece in pieces)
    queue = pieces[::-1]
    while left:
        wanted = 1 << (left.bit_length() - 1)
        left -= wanted
        sequence = []
        while wanted:
            doc, start, length = queue.pop()
            taken = min(length, wanted)
            sequence.append((doc, start, taken))
            if taken < length:
                queue.append((doc, start + taken, length - taken))
            wanted -= taken
        sequences.append(sequence)
    return sequences


def pack_documents(documents: DataFrame, tokenizer_file: str, end_id: int = 1) -> DataFrame:
    """One row per piece: where it is in its document and where in its sequence.

    Every text is encoded whole and ends with ``end_id``; null and empty texts are that id alone.
    ``sequence_id`` is unique over all tasks.
    """
    return documents.select("doc_id", "text").mapInArrow(
        functools.partial(_pack_batches, tokenizer_file, end_id), PIECE_SCHEMA)


def _pack_batches(tokenizer_file: str, end_id: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoder = word_encoder(tokenizer_file)
    end = np.array([end_id], "<u4").tobytes()
    next_id = TaskContext.get().partitionId() << 40
    group: list[tuple[int | None, bytes]] = []
    held = 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            group.append((doc_id, encoder.encode(text.as_py()) + end))
            held += len(group[-1][1]) // 4
            if held >= GROUP_TOKENS:
                packed = pack([len(ids) // 4 for _, ids in group])
                yield _rows(group, packed, next_id)
                next_id += len(packed)
                group, held = [], 0
    if group:
        yield _rows(group, pack([len(ids) // 4 for _, ids in group]), next_id)


def _rows(group: list[tuple[int | None, bytes]], sequences: list[list[Piece]], next_id: int) -> pa.RecordBatch:
    columns: list[list] = [[] for _ in range(7)]
    for sequence_id, pieces in enumerate(sequences, next_id):
        offset = 0
        for doc, start, length in pieces:
            doc_id, ids = group[doc]
            checksum = zlib.crc32(memoryview(ids)[4 * start:4 * (start + length)])
            for column, value in zip(columns, (doc_id, start, length, checksum, len(ids) // 4, sequence_id, offset)):
                column.append(value)
            offset += length
    names = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]
    return pa.record_batch([pa.array(column, pa.int64()) for column in columns], names)


def packed_sequences(spark: SparkSession, base: str, tokenizer_file: str | None = None) -> DataFrame:
    """Packs all ``documents`` into sequences of at most 2048 tokens."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{base}/documents.parquet"), tokenizer_file)
