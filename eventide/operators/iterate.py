"""Feedback loops: step rows until they leave the loop.

Spark plans have no cycles, so a loop is a driver-side sequence of passes.  Each
pass applies up to ``steps`` steps to every row still in the loop inside one
higher-order ``aggregate`` (no Python per row), rows that left are set aside,
and the remaining rows are checkpointed to the shared checkpoint folder so the
lineage -- and the plan -- stays one pass long.  ``steps`` doubles every pass,
so a loop of ``r`` rounds needs about ``log2 r`` passes while no row is stepped
more than twice as often as it needs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def iterate_until_exit(df: DataFrame, value: str, step: Callable[[Column], Column],
                       stays: Callable[[Column], Column], max_iterations: int,
                       first_steps: int = 64, out_value: str = "final_value",
                       out_rounds: str = "rounds") -> DataFrame:
    """Apply ``step`` to ``value`` until ``stays(new value)`` is false.

    Every row is stepped at least once.  The result holds every input row with
    the value it left with and the number of steps taken.  Raises
    ``RuntimeError`` when rows are still in the loop after ``max_iterations``.
    """
    state_type = F.struct(F.col(value).alias("v"), F.lit(0).cast("bigint").alias("n"),
                          F.lit(False).alias("out"))
    active = df.withColumn("_s", state_type)
    done_parts: list[DataFrame] = []
    total = 0
    steps = first_steps
    while True:
        steps = min(steps, max_iterations - total)

        def one(s, _i):
            nv = step(s["v"])
            moved = F.struct(nv.alias("v"), (s["n"] + 1).alias("n"), (~stays(nv)).alias("out"))
            return F.when(s["out"], s).otherwise(moved)

        stepped = active.withColumn("_s", F.aggregate(F.sequence(F.lit(1), F.lit(steps)),
                                                      F.col("_s"), one))
        stepped = stepped.checkpoint(eager=True)
        total += steps
        done_parts.append(stepped.where(F.col("_s.out")))
        active = stepped.where(~F.col("_s.out"))
        if active.isEmpty():
            break
        if total >= max_iterations:
            raise RuntimeError(f"rows still in the loop after {max_iterations} iterations")
        steps *= 2
    result = done_parts[0]
    for part in done_parts[1:]:
        result = result.unionByName(part)
    return (result.withColumn(out_value, F.col("_s.v")).withColumn(out_rounds, F.col("_s.n"))
                  .drop("_s"))


def iterate_vectorized(df: DataFrame, value: str, step: Callable, stays: Callable,
                       max_iterations: int, out_value: str = "final_value",
                       out_rounds: str = "rounds") -> DataFrame:
    """Loop each row through a vectorized ``step`` until ``stays`` is false.

    ``step`` and ``stays`` take and return NumPy arrays.  Rows never feed each
    other, so every task loops over its own Arrow batches: one round costs one
    array operation over the rows still in the loop, and nothing is shuffled or
    checkpointed.  Every row is stepped at least once; ``RuntimeError`` is raised
    when rows are still in the loop after ``max_iterations`` rounds.
    """
    import numpy as np
    import pandas as pd

    fields = [f for f in df.schema.fields]
    out_schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in fields]
                           + [f"`{out_value}` bigint", f"`{out_rounds}` bigint"])

    def run(batches):
        for pdf in batches:
            v = pdf[value].to_numpy(dtype=np.int64, copy=True)
            rounds = np.zeros(len(v), dtype=np.int64)
            active = np.arange(len(v))
            done = 0
            while len(active):
                if done >= max_iterations:
                    raise RuntimeError(f"rows still in the loop after {max_iterations} iterations")
                v[active] = step(v[active])
                rounds[active] += 1
                active = active[stays(v[active])]
                done += 1
            out = pdf.copy()
            out[out_value] = pd.Series(v, index=pdf.index)
            out[out_rounds] = pd.Series(rounds, index=pdf.index)
            yield out

    return df.mapInPandas(run, out_schema)
