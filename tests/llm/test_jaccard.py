"""The similarity join against comparing every pair, and components against a union of links."""

import os
import random
import re

import pytest

from eventide.llm import components, jaccard
from tests.llm.conftest import ODD_TEXTS, prose


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts):
    sets = {i: shingle_set(text) for i, text in texts.items()}
    holders = {}
    for i, own in sets.items():
        for shingle in own:
            holders.setdefault(shingle, []).append(i)
    parent = {i: i for i in texts}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, own in sets.items():
        for j in {j for shingle in own for j in holders[shingle] if j < i}:
            if 100 * len(own & sets[j]) >= 75 * len(own | sets[j]):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return {i: (len(own), root(i)) for i, own in sets.items()}


def edited(text, share, seed):
    rng = random.Random(seed)
    return " ".join(f"new{rng.random()}" if rng.random() < share else word for word in text.split())


@pytest.fixture(scope="module")
def groups():
    """Made-up near copies: chains, hubs with borderline copies, and texts around one common passage."""
    texts = list(ODD_TEXTS)
    hub, passage = prose(50, 150), prose(60, 60)
    texts += [edited(hub, 0.03 + 0.00015 * i, i) for i in range(160)] + [hub]
    texts += [passage + " " + prose(1000 + i, 5 + i) for i in range(120)]
    chain = prose(70, 700).split()
    texts += [" ".join(chain[40 * i:40 * i + 400]) for i in range(8)]
    texts += [prose(80, 12), prose(80, 13), prose(80, 15), "A b C", "a B c", "a b c d e", "a b c d e f"]
    random.Random(1).shuffle(texts)
    return texts


def test_equals_brute_force(spark, make_documents, groups, monkeypatch):
    found = jaccard.join_similar(make_documents(groups).repartition(4)).collect()
    expected = brute_force(dict(enumerate(groups)))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected
    monkeypatch.setattr(jaccard, "GROUP", 7)
    monkeypatch.setattr(jaccard, "QUERIES", 5)
    frame = make_documents(groups)
    found = jaccard.join_similar(frame.unionByName(frame.where("doc_id % 3 = 0"))).collect()
    assert len(found) == len(groups) + -(-len(groups) // 3)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected


def test_a_shortened_copy_just_over_three_quarters(spark, make_documents):
    """Sets of 193 and 145 shingles, and pairs around them, on both sides of the limit."""
    texts = [" ".join(prose(2000 + size, size + 4).split()[:length + 4])
             for size in range(190, 200) for length in (size, -(-3 * size // 4), -(-3 * size // 4) - 1)]
    found = jaccard.join_similar(make_documents(texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(dict(enumerate(texts)))


def test_equals_brute_force_on_documents(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    found = jaccard.similar_documents(spark, sf001).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force({r.doc_id: r.text for r in rows})


def test_one_document_of_each_component_stays(spark, make_documents):
    frame = make_documents([prose(1), prose(2), prose(1), None, "", prose(1).upper()]).withColumnRenamed("lang", "component_id")
    kept = jaccard.one_per_component(frame)
    assert kept.columns == frame.columns and {r.doc_id for r in kept.collect()} == {0, 1, 3, 4}
    assert jaccard.one_per_component(frame.limit(0)).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(10, 60)] + [(5, 5), (3, 2), (2, 3)]
    random.Random(2).shuffle(links)
    rows = components.components(spark.createDataFrame(links, "a long, b long")).collect()
    found = dict(map(tuple, rows))
    assert len(rows) == len(found) == 41 + 51 + 2
    assert all(found[i] == 100 for i in range(100, 141)) and found[59] == found[7] == 7 and found[3] == 2
