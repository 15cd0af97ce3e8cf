"""Removes passages that earlier documents already have, wherever in a text they begin and end.

A passage is repeated if ``min_words`` words in a row occur elsewhere, without regard to case,
spacing and the punctuation around words. The occurrence with the smallest document id and position
stays, all later ones are cut in their full length. In a text that repeats itself, an occurrence that
overlaps the one that stays is no later one.

Comparing every window of that many words would mean a row per word. So each window is first
reduced to its anchor, the smallest hash of the ``ANCHOR``-word sequences in it. Neighbouring
windows mostly share their anchor, and equal windows have equal anchors. Only windows whose anchor
occurs more than once are then compared whole.
"""

from __future__ import annotations

import functools
import re
import string
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import work_path

MIN_WORDS = 30
ANCHOR = 8
_WORD = re.compile(r"\S+")
_MIX, _MIX_SUM = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)


class _WordHashes(dict):
    """Hashes of frequent words, equal for words that differ in case or outer punctuation."""

    def __missing__(self, word: str) -> int:
        if len(self) > 200_000:
            self.clear()
        plain = word.lower()
        self[word] = value = xxhash.xxh3_64_intdigest(plain.strip(string.punctuation) or plain)
        return value


_word_hashes = _WordHashes()


def _mixed(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    both = (one ^ (one >> _SHIFT)) * _MIX + other
    return (both ^ (both >> _SHIFT)) * _MIX_SUM


def _over(values: np.ndarray, width: int, combine: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """``width`` neighbouring values combined, for each place that has so many. Parts may overlap."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = combine(values[:-step], values[step:])
        reach += step
    return values


def _sequences(text: str | None, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of a text's words and of its short sequences, and the anchor of each window."""
    words = (text or "").split()
    hashes = np.fromiter(map(_word_hashes.__getitem__, words), np.uint64, len(words))
    if len(words) < min_words:
        return hashes, hashes[:0], hashes[:0]
    short = _over(hashes, min(ANCHOR, min_words), _mixed)
    return hashes, short, _over(short, len(short) - len(words) + min_words, np.minimum)


def anchors(text: str | None, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The different anchors of a text's windows, and at how many places each is one."""
    _, short, least = _sequences(text, min_words)
    around = np.zeros(len(short) - len(least), np.uint64)
    chosen = short == _over(np.concatenate([around, least, around]), len(around) + 1, np.maximum)
    found, places = np.unique(short[chosen], return_counts=True)
    return found.view(np.int64), places


def windows(text: str | None, wanted: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and digest of each window that has one of the ``wanted`` anchors."""
    hashes, _, least = _sequences(text, min_words)
    places = np.flatnonzero(np.isin(least.view(np.int64), wanted))
    return places, _over(hashes, min_words, _mixed)[places].view(np.int64)


def _anchor_batches(min_words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (whole.slice(i, 1000) for whole in batches for i in range(0, len(whole), 1000)):
        found, places = zip(*(anchors(text.as_py(), min_words) for text in batch["text"]))
        row_keys = np.repeat(batch["row_key"].to_numpy(), list(map(len, found)))
        yield pa.record_batch([pa.array(row_keys), pa.array(np.concatenate(found)), pa.array(np.concatenate(places))],
                              ["row_key", "anchor", "places"])
    _word_hashes.clear()  # the worker lives on and needs its memory for other stages


def _window_batches(min_words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (whole.slice(i, 500) for whole in batches for i in range(0, len(whole), 500)):
        places, digests = zip(*(windows(text.as_py(), wanted.values.to_numpy(), min_words)
                                for text, wanted in zip(batch["text"], batch["anchors"])))
        rows = np.repeat(np.arange(len(batch)), list(map(len, places)))
        yield pa.record_batch([batch["row_key"].take(pa.array(rows)), batch["doc_id"].take(pa.array(rows)),
                               pa.array(np.concatenate(places).astype(np.int32)), pa.array(np.concatenate(digests))],
                              ["row_key", "doc_id", "word", "digest"])
    _word_hashes.clear()


def _passage_batches(min_words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins a document's repeated windows, given in order, where they touch."""
    for batch in batches:
        rows = []
        for row_key, found in zip(batch["row_key"].to_pylist(), batch["found"]):
            words, doc_ids = (found.values.field(name) for name in ("word", "doc_id"))
            words = words.to_numpy()
            starts = np.flatnonzero(np.diff(words, prepend=-min_words - 1) > min_words)
            ends = words[np.append(starts[1:], len(words)) - 1] + min_words
            rows.append((row_key, [{"start": s, "end": e, "doc_id": d} for s, e, d in zip(
                words[starts].tolist(), ends.tolist(), doc_ids.take(pa.array(starts)).to_pylist())]))
        keys, passages = zip(*rows) if rows else ((), ())
        kind = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("doc_id", pa.int64())])
        yield pa.record_batch([pa.array(keys, pa.int64()), pa.array(passages, pa.list_(kind))], ["row_key", "passages"])


def repeated_passages(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Per document row with repeated passages: ``row_key`` and ``passages``, each with its first word,
    the word after it and the document that has it first.

    Anchors and digests are combined before the shuffle, so a passage that a third of all documents
    share costs one row per task there; the joins that follow deal such a passage's rows over many tasks.
    """
    spark = documents.sparkSession

    def saved(frame: DataFrame, name: str) -> DataFrame:
        path = work_path(spark, name)
        frame.write.parquet(path)
        return spark.read.parquet(path)

    texts = documents.select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", "text")
    found = saved(texts.select("row_key", "text").mapInArrow(
        functools.partial(_anchor_batches, min_words), "row_key long, anchor long, places long"), "text-anchors")
    common = found.groupBy("anchor").agg(F.sum("places").alias("n")).where("n > 1").select("anchor")
    wanted = saved(found.join(common, "anchor").groupBy("row_key").agg(
        F.collect_set("anchor").alias("anchors")), "common-anchors")
    found = saved(texts.join(wanted, "row_key").mapInArrow(
        functools.partial(_window_batches, min_words), "row_key long, doc_id long, word int, digest long"), "text-windows")
    first = found.groupBy("digest").agg(F.min(F.struct("doc_id", "word")).alias("first"),
                                        F.count("*").alias("n")).where("n > 1").select("digest", "first")
    kept = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("word") < F.col("first.word") + min_words)
    later = found.join(first, "digest").where(~kept)
    return later.groupBy("row_key").agg(
        F.sort_array(F.collect_list(F.struct("word", "first.doc_id"))).alias("found")).mapInArrow(
        functools.partial(_passage_batches, min_words),
        "row_key long, passages array<struct<start:int, end:int, doc_id:long>>")


def remove_repeated(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` without repeated passages, and with ``_removed``: the spans cut from each text.

    Every row stays, with its own columns. A text that only repeats others becomes empty, null stays
    null. Rows equal in id and text count as one document and keep the same passages. Spans have
    the original offsets and the document that keeps the passage.
    """
    def cut(texts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for text_column, passages_column in texts:
            rows = []
            for text, passages in zip(text_column, passages_column):
                spans = []
                if passages is not None:
                    words = [word.span() for word in _WORD.finditer(text)]
                    spans = [(words[one["start"]][0], words[one["end"] - 1][1], one["doc_id"]) for one in passages]
                kept, at = [], 0
                for start, end, _ in spans:
                    kept.append(text[at:start])
                    at = end
                    while at < len(text) and text[at].isspace():
                        at += 1
                rows.append(("".join([*kept, text[at:]]).rstrip() if spans else text,
                             [{"start": s, "end": e, "first_doc_id": d} for s, e, d in spans]))
            yield pd.DataFrame(rows, columns=["text", "removed"])

    cut_text = F.pandas_udf(cut, "text string, removed array<struct<start:int, end:int, first_doc_id:long>>")
    path = work_path(documents.sparkSession, "repeated-passages")
    repeated_passages(documents, min_words).write.parquet(path)  # Spark then knows its size for the join
    repeated = documents.sparkSession.read.parquet(path).select(F.struct("row_key", "passages").alias("_repeated"))
    joined = documents.join(repeated, F.xxhash64("doc_id", "text") == F.col("_repeated.row_key"), "left")
    return (joined.withColumn("_cut", cut_text.asNondeterministic()("text", F.col("_repeated.passages")))
            .withColumns({"text": F.col("_cut.text"), "_removed": F.col("_cut.removed")})
            .drop("_cut", "_repeated"))


def without_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated passages removed and ``n_chars`` brought up to date."""
    return remove_repeated(documents).drop("_removed").withColumn(
        "n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)).select(documents.columns)


def deduplicated_texts(spark: SparkSession, base: str) -> DataFrame:
    """Every document's text without repeated passages, and what was removed."""
    documents = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return remove_repeated(documents).select("doc_id", "text", F.col("_removed").alias("removed"))
