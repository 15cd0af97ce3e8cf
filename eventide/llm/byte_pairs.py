"""Byte-level BPE encoding and decoding with the ``tiktoken`` library and a local rank file.

Long texts are encoded in segments. A segment ends before a space that stands between two visible
characters: the split pattern always starts a new match there, so the ids of the segments, joined,
are those of the whole text, while the library's working memory follows the segment. Decoding
joins the raw bytes of the ids, so it also restores bytes that are not valid UTF-8 on their own.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

#: The split pattern that the rank files were made with.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SEGMENT = 100_000
_SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")


@functools.cache
def load_encoding(rank_file: str, pattern: str = PATTERN) -> tiktoken.Encoding:
    """The encoding of a rank file: one base64 token and its rank on each line."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def segments(text: str, length: int = SEGMENT) -> Iterator[str]:
    """Cuts a text at the first safe boundary after every ``length`` characters."""
    start = 0
    while len(text) - start > length:
        cut = _SAFE_CUT.search(text, start + length)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode(encoding: tiktoken.Encoding, text: str | None) -> list[int]:
    """Ids of the whole text, special tokens' strings being ordinary text; null counts as empty."""
    ids: list[int] = []
    for part in segments(text or ""):
        ids += encoding.encode_ordinary(part)
    return ids


def decode(encoding: tiktoken.Encoding, ids: list[int]) -> bytes:
    """The bytes that the ids stand for."""
    return encoding.decode_bytes(ids)


def encode_documents(documents: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id`` and the whole text's ids as an array of integers."""
    return documents.select("doc_id", "text").mapInArrow(
        functools.partial(_encode_batches, rank_file), "doc_id long, ids array<int>")


def _encode_batches(rank_file: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoding = load_encoding(rank_file)
    for batch in batches:
        ids = [encode(encoding, text) for text in batch["text"].to_pylist()]
        yield pa.record_batch([batch["doc_id"], pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])


def _digest_batches(rank_file: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoding = load_encoding(rank_file)
    names = [str(i) for i in range(encoding.n_vocab)]
    for batch in batches:
        rows: list[tuple[int, str, str]] = []
        for text in batch["text"]:
            ids = encode(encoding, text.as_py())
            rows.append((len(ids),
                         hashlib.sha256(",".join(map(names.__getitem__, ids)).encode()).hexdigest(),
                         hashlib.sha256(decode(encoding, ids)).hexdigest()))
        lengths, of_ids, of_bytes = zip(*rows) if rows else ((), (), ())
        yield pa.record_batch(
            [batch["doc_id"], pa.array(lengths, pa.int64()), pa.array(of_ids, pa.string()),
             pa.array(of_bytes, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def encoding_digests(spark: SparkSession, base: str, rank_file: str | None = None) -> DataFrame:
    """Encodes and decodes every row of ``documents`` in one pass over the table.

    Returns the number of ids, the SHA-256 of the decimal ids joined by commas, and the SHA-256 of
    the decoded bytes, which for any text is that of its UTF-8 form.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    documents = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return documents.mapInArrow(
        functools.partial(_digest_batches, rank_file),
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
