"""Rules against a plain restatement, and the classifier on held-out labels."""

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import classifier, rules
from tests.llm.conftest import ODD_TEXTS, prose


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    covered = {i + j for i, window in enumerate(windows) if seen[window] > 1 for j in range(3)}
    lines, duplicates = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            duplicates += line in lines
            lines.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), duplicates, len(covered))


def test_counts_and_base_rules(spark, make_documents, save):
    texts = ODD_TEXTS + ["a b c " * 60, "a b a b a", "x y z q x y z", prose(4) + " " + prose(4)]
    rows = rules.quality_rules(spark, save(documents=make_documents(texts))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        counts = plain_counts(texts[row.doc_id])
        assert tuple(row)[1:6] == counts
        assert row.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert not (row.base_failed and row.kept)


def test_thresholds_follow_each_group(spark, make_documents):
    """Texts with many symbols are normal in one made-up source and junk in another."""
    noisy = [prose(i).replace(" ", " # ") for i in range(40)]
    frame = make_documents([prose(i) for i in range(100, 140)] + noisy[:2]).fillna({"source": "s", "lang": "en"})
    other = make_documents(noisy).withColumn("source", F.lit("code")).withColumn("doc_id", F.col("doc_id") + 1000)
    kept = {r.doc_id for r in rules.keep_good(frame.unionByName(other)).collect()}
    assert kept == set(range(40)) | set(range(1000, 1040))


def test_junk_in_two_fifths_of_a_group_goes(spark, make_documents):
    """The junk is made up: good text with a symbol after each word."""
    texts = [prose(i) for i in range(60)] + [prose(i).replace(" ", " # ") for i in range(60, 100)]
    frame = make_documents(texts).withColumns({"lang": F.lit("en"), "source": F.lit("s")})
    assert {r.doc_id for r in rules.keep_good(frame).collect()} == set(range(60))


def test_keep_good_leaves_columns_alone(spark, make_documents):
    frame = make_documents([prose(1), None]).withColumn("kept", F.lit("x")).withColumn("n_words", F.lit(1))
    assert rules.keep_good(frame).columns == frame.columns
    assert rules.keep_good(frame.limit(0)).count() == 0


@pytest.fixture(scope="module")
def scored(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return classifier.quality_scores(spark, base).join(
        spark.read.parquet(f"{base}/labels.parquet"), "doc_id", "left").toPandas()


def test_held_out_accuracy(scored):
    assert scored.score.between(0, 1).all()
    assert (scored.predicted == (scored.score >= 0.3)).all()
    test = scored[scored.held_out & scored.quality.notna()]
    good, bad = test[test.quality == 1], test[test.quality == 0]
    assert len(bad) > 50
    assert good.predicted.mean() > 0.97 and bad.predicted.mean() < 0.1


def test_score_equals_the_density_ratio():
    rng = np.random.default_rng(0)
    size = len(classifier.FEATURES)
    groups = [rng.normal(c, 1 + c, (200, size)) for c in (0, 1)]
    model = classifier.Discriminant.of(np.array([200.0, 200.0]), np.array([g.sum(0) for g in groups]),
                                       np.array([g.T @ g for g in groups]), 0.0, 0.0)
    row = rng.normal(0.5, 1, size)
    density = [np.exp(-0.5 * (row - g.mean(0)) @ np.linalg.solve(np.cov(g.T, bias=True), row - g.mean(0)))
               / np.sqrt(np.linalg.det(np.cov(g.T, bias=True))) for g in groups]
    assert np.isclose(model.score(row[None])[0], density[1] / sum(density))


def test_odd_texts_and_missing_labels(spark, make_documents, save):
    texts = ODD_TEXTS + [prose(i) for i in range(60)] + ["!! ## " * 50] * 20
    documents = make_documents(texts)
    labels = documents.select("doc_id", F.when(F.col("doc_id") % 9 != 0, (~F.col("text").startswith("!!")).cast("int")).alias("quality"))
    base = save(documents=documents, labels=labels)
    assert classifier.quality_scores(spark, base).where("score between 0 and 1").count() == len(texts)
    with pytest.raises(ValueError):
        classifier.quality_scores(spark, save(documents=documents, labels=labels.limit(0)))
