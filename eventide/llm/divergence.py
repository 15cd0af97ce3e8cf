"""Shows how far the vocabularies of a language's sources differ, and by which terms.

A term is a run of letters; every character beyond ASCII counts as one. Case matters only beyond ASCII. A
language keeps the terms that ``MIN_DOCS`` of its documents have. Each source gives each kept term a share,
smoothed by two, in units of 10**-9. The divergence of two shares p and q is (p - q)**2 / (p + q), rounded
down. It is summed over all kept terms for two sources, and listed by term for a source and its whole language.

Terms are counted in bulk. Up to eight bytes fit in one 64-bit integer and up to sixteen in two. These are
sorted by radix, and each run of equal ones gives a count. Longer terms are sorted as bytes, in buckets of
similar length.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.session import work_path

MIN_DOCS = 10
TOP_TERMS = 10
#: Bytes of text that are counted at once, and shares (terms times sources) that are compared at once.
CHUNK, CELLS = 16_000_000, 250_000

#: Each byte's lower-case form, or 0 if it belongs to no term.
_LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], np.uint8)


def _radix_order(keys: list[np.ndarray]) -> np.ndarray:
    """Stable order by unsigned keys, the least significant first. NumPy sorts 16-bit integers by radix."""
    order = np.arange(len(keys[0]))
    for key in keys:
        for shift in range(0, key.itemsize * 8, 16):
            digits = (key >> key.dtype.type(shift)).astype(np.uint16)
            if len(digits) and (digits != digits[0]).any():
                order = order[np.argsort(digits[order], kind="stable")]
    return order


def _runs(order: np.ndarray, same: list[np.ndarray], docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First place of each run of entries alike in ``same``, its length and its number of documents."""
    change = np.zeros(len(order), bool)
    change[:1] = True
    for key in same:
        key = key[order]
        change[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(change)
    docs = docs[order]
    change[1:] |= docs[1:] != docs[:-1]
    return order[starts], np.diff(starts, append=len(order)), np.add.reduceat(change, starts, dtype=np.int64)


def term_counts(texts: pa.StringArray, groups: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Terms of the texts by group: the term, its group, its occurrences and the texts that have it."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets -= offsets[0]
    letters = np.zeros(len(raw) + 16, np.uint8)
    np.take(_LETTERS, raw, out=letters[:len(raw)])
    inside = letters[:len(raw)] != 0
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(raw))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sizes = ends - begins
    docs = np.searchsorted(offsets, begins, "right") - 1
    groups = groups[docs]
    at = np.ndarray(len(raw) + 9, ">u8", letters, strides=(1,))

    def word(starts: np.ndarray, size: np.ndarray) -> np.ndarray:
        unused = (8 * (8 - size)).astype(np.uint64)
        return at[starts].astype(np.uint64) >> unused << unused

    for low, high in ((1, 8), (9, 16)):
        mine = np.flatnonzero((sizes >= low) & (sizes <= high))
        start, size, doc, group = begins[mine], sizes[mine], docs[mine], groups[mine]
        words = [word(start, np.minimum(size, 8))]
        if low > 8:
            words.insert(0, word(start + 8, size - 8))
        found, counts, having = _runs(_radix_order([group, *words]), [group, *words], doc)
        columns = np.stack([one[found] for one in reversed(words)], axis=1).astype(">u8").view(np.uint8).reshape(len(found), 8 * len(words))
        size = size[found]
        data = columns[np.arange(columns.shape[1]) < size[:, None]]
        ends_at = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
        yield pa.StringArray.from_buffers(len(found), pa.py_buffer(ends_at), pa.py_buffer(data)), group[found], counts, having
    width = np.where(sizes > 16, np.ceil(np.log2(np.maximum(sizes, 1))), 0)
    for power in np.unique(width[width > 0]):
        mine = np.flatnonzero(width == power)
        whole = letters.tobytes()
        terms = np.array([whole[a:b] for a, b in zip(begins[mine], ends[mine])], "S")
        by_group = np.argsort(groups[mine], kind="stable")
        order = by_group[np.argsort(terms[by_group], kind="stable")]
        found, counts, having = _runs(order, [groups[mine], terms], docs[mine])
        yield pa.array(terms[found].tolist(), pa.binary()).cast(pa.string()), groups[mine][found], counts, having


def _chunks(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``size`` bytes of text, and at least one row."""
    offsets = np.frombuffer(batch["text"].buffers()[1], np.int32)[batch["text"].offset:][:len(batch) + 1].astype(np.int64)
    start = 0
    while start < len(batch):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def _count_batches(chunk: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches if len(whole) for part in _chunks(whole, chunk)):
        keys = pd.MultiIndex.from_arrays([batch["lang"].to_pylist(), batch["source"].to_pylist()])
        codes, names = pd.factorize(keys)
        langs, sources = (pa.array([name[i] for name in names], pa.string()) for i in (0, 1))
        for terms, groups, counts, docs in term_counts(batch["text"], codes.astype(np.uint32)):
            group = pa.array(groups)
            yield pa.record_batch([langs.take(group), sources.take(group), terms, pa.array(counts), pa.array(docs)],
                                  ["lang", "source", "term", "n", "docs"])


def _shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + 10**9 * (counts + 2) / totals, rounded down; exact for totals up to 9 * 10**15."""
    value, rest = np.zeros_like(counts), counts + 2
    for _ in range(3):
        rest = rest * 1000
        value = value * 1000 + rest // totals
        rest %= totals
    return value + 1


def _divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compare(sources: pd.DataFrame, terms: pd.DataFrame) -> pd.DataFrame:
    """One block of a language's terms: its part of each pair's sum, and each source's top terms."""
    sources = sources.sort_values("source", ignore_index=True)
    names, lang = sources["source"].to_numpy(), sources["lang"].iloc[0]
    items, columns = np.unique(terms["term"].to_numpy(), return_inverse=True)
    counts = np.zeros((len(names), len(items)), np.int64)
    counts[pd.Index(names).get_indexer(terms["source"]), columns] = terms["n"]
    smoothing, totals = 2 * int(sources["kept_terms"].iloc[0]), sources["total"].to_numpy()
    shares = _shares(counts, totals[:, None] + smoothing)
    whole = _shares(counts.sum(axis=0), totals.sum() + smoothing)
    found = []
    for i, name in enumerate(names):
        values = _divergence(shares[i], shares).sum(axis=1)
        found += [(lang, name, "pair", other, int(value)) for other, value in zip(names, values) if other != name]
        own = np.flatnonzero((counts[i] > 0) & (shares[i] > whole))
        values = _divergence(shares[i, own], whole[own])
        found += [(lang, name, "term", items[own[k]], int(values[k])) for k in np.lexsort((own, -values))[:TOP_TERMS]]
    return pd.DataFrame(found, columns=["lang", "source", "part", "item", "value"])


def source_divergence(documents: DataFrame) -> DataFrame:
    """Per language and source: its divergence from each other source (part ``pair``) and the terms that it
    uses more than its language does (part ``term``, the top ``TOP_TERMS``), ranked by ``value``.

    A null text, language or source counts as empty. Each row is a document, so repeated rows count again.
    A source without terms still appears, and a language without kept terms has pairs of value 0. Other
    columns are ignored. An empty table gives an empty result.
    """
    spark = documents.sparkSession

    def saved(frame: DataFrame, name: str) -> DataFrame:
        path = work_path(spark, name)
        frame.write.parquet(path)
        return spark.read.parquet(path)

    texts = documents.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    counted = texts.mapInArrow(functools.partial(_count_batches, CHUNK),
                               "lang string, source string, term string, n long, docs long")
    counts = saved(counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")
    common = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= MIN_DOCS).drop("docs")
    kept = saved(counts.drop("docs").join(common, ["lang", "term"]), "kept-terms")

    vocabulary = kept.groupBy("lang").agg(F.count_distinct("term").alias("kept_terms"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = (texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
               .join(vocabulary, "lang", "left").na.fill(0, ["total", "kept_terms"]))
    languages = saved(sources.groupBy("lang").agg(
        F.ceil(F.greatest(F.max("kept_terms") * F.count("*") / CELLS, F.lit(1))).cast("long").alias("blocks")), "term-blocks")
    blocks = sources.join(languages, "lang").select(
        "lang", "source", "total", "kept_terms", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    terms = kept.join(languages, "lang").withColumn("block", F.pmod(F.xxhash64("term"), "blocks"))
    found = blocks.groupBy("lang", "block").cogroup(terms.groupBy("lang", "block")).applyInPandas(
        _compare, "lang string, source string, part string, item string, value long")
    best = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
            .withColumn("rank", F.row_number().over(best)).where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS)))


def document_divergence(spark: SparkSession, base: str) -> DataFrame:
    """The divergence of all sources of ``documents``."""
    return source_divergence(spark.read.parquet(f"{base}/documents.parquet"))
