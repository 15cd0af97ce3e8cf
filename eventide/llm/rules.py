"""Quality rules with thresholds learned from the corpus, per language and source.

Each text gets a few counts (words, symbols, repeated lines, repeated three-word windows) and from
them six ratios. Mergeable quantile sketches of the ratios, one set per language and source, give
each group its own upper limits: the median plus a multiple of the spread around it. A text is kept
if it passes two base rules and none of its ratios is over its group's limit. The sketches merge
map-side, so a group of any size costs one small row per task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import work_path

SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
SYMBOLS = b"#*$%&|<>"
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
CAPITAL = re.compile(r"[^\W\d_a-zß-öø-ÿ]{2,}")

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_ALL_COUNTS = [*COUNTS, "n_lines", "n_marks", "n_capitals"]

#: Ratio name -> (numerator, denominator, least spread). The least spread keeps a group whose
#: texts are nearly all alike from rejecting the first text that differs slightly.
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words", 0.05),
    "marks_per_char": ("n_marks", "word_chars", 0.02),
    "capitals_per_char": ("n_capitals", "word_chars", 0.03),
    "duplicate_lines": ("n_dup_lines", "n_lines", 0.20),
    "repeated_words": ("n_repeat_words", "n_words", 0.12),
    "chars_per_word": ("word_chars", "n_words", 1.0),
}


def count_text(text: str | None) -> tuple[int, ...]:
    """The counts of one whole text; null counts as empty, which gives zeros."""
    if not text:
        return (0,) * len(_ALL_COUNTS)
    raw = text.encode()
    words = raw.split()
    solid = raw.translate(None, SPACE)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (len(words), len(text) - (len(raw) - len(solid)), len(solid) - len(solid.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), _repeated(words), len(lines),
            len(solid) - len(solid.translate(None, PUNCTUATION)), sum(map(len, CAPITAL.findall(text))))


def _repeated(words: list[bytes]) -> int:
    """Words inside a three-word window that occurs at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    covered = until = 0
    for i, window in enumerate(windows):
        if seen[window] > 1:
            covered += i + 3 - max(i, until)
            until = i + 3
    return covered


def _count_batches(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        yield pd.DataFrame([count_text(text) for text in batch], columns=_ALL_COUNTS)


def text_counts(text: Column) -> Column:
    """A struct of the counts of ``count_text``. The optimizer may not repeat or move it."""
    counts = F.pandas_udf(_count_batches, ", ".join(f"{name} long" for name in _ALL_COUNTS))
    return counts.asNondeterministic()(text)


def _ratio(counts: Column, name: str) -> Column:
    above, below, _ = RATIOS[name]
    return F.coalesce(F.try_divide(counts[above].cast("double"), counts[below].cast("double")), F.lit(0.0))


def passes_base(counts: Column, min_words: int = 50, most_repeated: int = 50) -> Column:
    return ((counts["n_words"] >= min_words)
            & (100 * counts["n_repeat_words"] <= most_repeated * counts["n_words"]))


def thresholds(documents: DataFrame, spread: float = 6.0, sketch_k: int = 400) -> DataFrame:
    """One row per (lang, source) with the upper limit of every ratio.

    All texts that pass the base rules take part. A limit is the median plus ``spread`` times the
    distance from the median to the nearer quartile. Junk lies on one side of the good texts, so the
    other quartile stays among them while junk is less than half of the group. A null language or source forms a group of its own.
    """
    counted = documents.select("lang", "source", text_counts(F.col("text")).alias("c"))
    counted = counted.where(passes_base(F.col("c")))
    sketches = counted.groupBy("lang", "source").agg(
        *(F.kll_sketch_agg_double(_ratio(F.col("c"), name), F.lit(sketch_k)).alias(name) for name in RATIOS))

    def limit(name: str) -> Column:
        middle = F.kll_sketch_get_quantile_double(name, F.lit(0.5))
        lower, upper = (F.kll_sketch_get_quantile_double(name, F.lit(part)) for part in (0.25, 0.75))
        return (middle + spread * F.greatest(F.least(middle - lower, upper - middle), F.lit(RATIOS[name][2] / 2))).alias(name)

    return sketches.select("lang", "source", *(limit(name) for name in RATIOS))


def judge(documents: DataFrame, spread: float = 6.0) -> DataFrame:
    """``documents`` with a struct ``_rules``: the counts, ``base_failed`` and ``kept``.

    Every input row stays, with its own columns. Empty and null texts fail the base rules. The
    thresholds are written to the shared work folder first, so Spark knows their size and
    broadcasts them only while they are small.
    """
    spark = documents.sparkSession
    path = work_path(spark, "rule-thresholds")
    thresholds(documents, spread).write.parquet(path)
    limits = spark.read.parquet(path)
    limits = limits.select(F.struct(*limits.columns).alias("_limits"))
    counted = documents.withColumn("_counts", text_counts(F.col("text")))
    joined = counted.join(limits, counted["lang"].eqNullSafe(F.col("_limits.lang"))
                          & counted["source"].eqNullSafe(F.col("_limits.source")), "left")
    counts, over = F.col("_counts"), F.lit(False)
    for name in RATIOS:
        over = over | F.coalesce(_ratio(counts, name) > F.col(f"_limits.{name}"), F.lit(False))
    base = passes_base(counts)
    return joined.withColumn(
        "_rules", F.struct("_counts.*", (~base).alias("base_failed"), (base & ~over).alias("kept"))
    ).drop("_counts", "_limits")


def keep_good(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that the rules keep, with their columns unchanged."""
    return judge(documents).where("_rules.kept").drop("_rules")


def quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Counts and verdict of every row of ``documents``."""
    documents = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text", "lang", "source")
    return judge(documents).select("doc_id", *(f"_rules.{name}" for name in COUNTS),
                                   "_rules.base_failed", "_rules.kept")
