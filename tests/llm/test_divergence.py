import random
import re
from collections import Counter, defaultdict

import pytest

from eventide.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "text string, lang string, source string, term string, docs string"


def brute_force(rows):
    counts, docs, result = defaultdict(Counter), defaultdict(Counter), []
    for text, lang, source, *_ in rows:
        found = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    for lang in docs:
        kept = {term for term, n in docs[lang].items() if n >= 10}
        own = {source: Counter({t: n for t, n in c.items() if t in kept}) for (one, source), c in counts.items() if one == lang}
        everything = sum(own.values(), Counter())

        def share(some, term):
            return 1 + 10**9 * (some[term] + 2) // (some.total() + 2 * len(kept))

        for source, some in own.items():
            pairs = [(sum((share(some, t) - share(other, t))**2 // (share(some, t) + share(other, t)) for t in kept), name)
                     for name, other in own.items() if name != source]
            terms = [((share(some, t) - share(everything, t))**2 // (share(some, t) + share(everything, t)), t)
                     for t in some if share(some, t) > share(everything, t)]
            for part, found, most in (("pair", pairs, None), ("term", terms, 10)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]
                result += [(lang, source, part, item, value, i) for i, (value, item) in enumerate(ranked, 1)]
    return sorted(result)


def made_up_rows(seed, count):
    """Words of all lengths around the limits of one and two integers, beyond ASCII too."""
    pick = random.Random(seed)
    words = ["a", "Ab", "é", "Éa", "日本", "eight__ab", "abcdefgh", "abcdefghi", "ABCDEFGHIJKLMNOP", "abcdefghijklmnopq",
             "ß" * 8, "ß" * 9, "x" * 40, "y" * 300, "x" * 39, " ", "don't", "a1b", "\x80", "😀"]
    weights = {source: [pick.random() for _ in words] for source in "abc"}
    return [("".join(f"{word}{pick.choice(' .1\n')}" for word in pick.choices(words, weights[source], k=pick.randrange(12))),
             pick.choice(["en", "de", None]), source if source != "c" else None, "x", "y")
            for source in pick.choices("abc", k=count)]


@pytest.mark.parametrize(("chunk", "cells"), [(16_000_000, 4_000_000), (100, 7)])
def test_equals_a_plain_count(spark, monkeypatch, chunk, cells):
    monkeypatch.setattr(divergence, "CHUNK", chunk)
    monkeypatch.setattr(divergence, "CELLS", cells)
    rows = made_up_rows(1, 300) + [(None, "en", "only null", "x", "y"), ("rare words", "fr", "a", None, None),
                                   ("", "fr", "b", None, None), ("long " * 50_000, "en", "a", "x", "y")]
    columns = ["lang", "source", "part", "item", "value", "rank"]
    found = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA)).select(columns).collect()
    assert sorted(map(tuple, found)) == brute_force(rows)


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
