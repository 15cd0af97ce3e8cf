"""A compact store of token ids: documents in ascending id order, coded in independent segments.

The store is a Parquet folder, so it can be on any file system that Spark writes, and a lost task
leaves nothing behind. A row is one segment: whole documents, their lengths, and their ids coded
by ``rans`` with one frequency table for all of the segment's blocks. ``part`` counts the writing
tasks in document order; ``part_start`` is the number of ids before the segment in its part.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm import rans
from eventide.llm.vocab import WordEncoder
from eventide.session import work_path

SEGMENT_SCHEMA = "part long, part_start long, n_tokens long, doc_ids array<long>, lengths array<long>, ids binary"
SEGMENT_IDS = 1 << 22


@functools.cache
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker."""
    return WordEncoder(tokenizer_file)


def write_store(documents: DataFrame, path: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Encodes every whole text, adds ``end_id``, and writes the store to ``path``.

    Null and empty texts give just the end id. Rows with equal ids are all written, in the order
    of their texts.
    """
    ordered = (documents.select("doc_id", "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(functools.partial(_segments, tokenizer_file, end_id), SEGMENT_SCHEMA) \
        .write.option("compression", "none").parquet(path)


def _segments(tokenizer_file: str, end_id: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoder = word_encoder(tokenizer_file)
    end = np.array([end_id], "<u4").tobytes()
    part, part_start = TaskContext.get().partitionId(), 0
    doc_ids: list[int | None] = []
    texts: list[bytes] = []
    held = 0

    def segment() -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(texts), "<u4")
        row = {"part": part, "part_start": part_start, "n_tokens": len(ids), "doc_ids": doc_ids,
               "lengths": [len(text) // 4 for text in texts], "ids": rans.encode_segment(ids)}
        return pa.RecordBatch.from_pylist([row], schema=pa.schema(
            [("part", pa.int64()), ("part_start", pa.int64()), ("n_tokens", pa.int64()),
             ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("ids", pa.binary())]))

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            doc_ids.append(doc_id)
            texts.append(encoder.encode(text.as_py()) + end)
            held += len(texts[-1]) // 4
            if held >= SEGMENT_IDS:
                yield segment()
                part_start += held
                doc_ids, texts, held = [], [], 0
    if texts:
        yield segment()


def read_documents(store: DataFrame) -> DataFrame:
    """Per document ``doc_id``, ``part``, ``part_start`` (ids before it in its part) and ``ids``,
    its token ids as little-endian unsigned 32-bit integers."""
    return store.mapInArrow(functools.partial(_documents, False),
                            "doc_id long, part long, part_start long, ids binary")


def _documents(digest: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = memoryview(rans.decode_segment(row["ids"]).astype("<u4").tobytes())
            lengths = np.array(row["lengths"])
            ends = np.cumsum(lengths)
            starts = ends - lengths
            pieces = [ids[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist())]
            where = [pa.array(row["doc_ids"], pa.int64()), pa.array([row["part"]] * len(lengths), pa.int64()),
                     pa.array(row["part_start"] + starts)]
            if digest:
                yield pa.record_batch([*where, pa.array(lengths), pa.array(list(map(zlib.crc32, pieces)), pa.int64())],
                                      ["doc_id", "part", "part_start", "n_tokens", "ids_crc32"])
            else:
                yield pa.record_batch([*where, pa.array(list(map(bytes, pieces)), pa.binary())],
                                      ["doc_id", "part", "part_start", "ids"])


def part_offsets(store: DataFrame) -> DataFrame:
    """The ids before each part: one row for every task that wrote the store."""
    totals = store.groupBy("part").agg(F.sum("n_tokens").alias("held"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before"))


def document_index(store: DataFrame) -> DataFrame:
    """Per document its position among all ids, its length and the CRC-32 of its ids, decoded from the store."""
    documents = store.mapInArrow(functools.partial(_documents, True),
                                 "doc_id long, part long, part_start long, n_tokens long, ids_crc32 long")
    # One small row per writing task, however many documents there are.
    return documents.join(F.broadcast(part_offsets(store)), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32")


def token_file_index(spark: SparkSession, base: str, tokenizer_file: str | None = None) -> DataFrame:
    """Writes the token store of ``documents`` and reads every document's ids back from it."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = work_path(spark, "token-store")
    write_store(spark.read.parquet(f"{base}/documents.parquet"), path, tokenizer_file)
    return document_index(spark.read.parquet(path))
