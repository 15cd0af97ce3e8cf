from pyspark.sql import functions as F

from eventide.llm import exact_search


def vectors():
    rows = [(i, [((i * j * 7919) % 2003 - 1000) / 1000 for j in range(1, 9)]) for i in range(0, 260)]
    rows += [(1000 + i, rows[5][1]) for i in range(30)]  # copies, so that scores tie
    rows += [(2000, None), (2001, [1.0, None]), (2002, [float("nan")]), (2003, [float("inf")] * 8),
             (2100, []), (2004, [0.5, -0.25])]
    return rows


def brute_force(rows, every):
    import math
    usable = {i: [math.floor(1024 * x) for x in v] for i, v in rows
              if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    for query in (i for i in usable if i % every == 0):
        scored = sorted((-sum(a * b for a, b in zip(usable[query], v)), i) for i, v in usable.items() if i != query)
        for rank, (score, i) in enumerate(scored[:10], 1):
            yield query, rank, i, -score


def test_equals_brute_force_in_any_blocks(spark, save):
    rows = vectors()
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    expected = sorted(brute_force(rows, 100))
    found = exact_search.nearest_vectors(spark, save(embeddings=frame))
    assert sorted(map(tuple, found.collect())) == expected
    weights = frame.select("vec_id", exact_search.quantized(F.col("embedding")).alias("weights"))
    small = exact_search.top_k(weights, weights.where("vec_id % 100 = 0"), row_block=50, query_block=2)
    assert sorted(map(tuple, small.collect())) == expected


def test_empty_table(spark, save):
    frame = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert exact_search.nearest_vectors(spark, save(embeddings=frame)).count() == 0
