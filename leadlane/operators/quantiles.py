"""Exact quantiles with linear interpolation in few passes, without a global sort.

The q-quantile of n values sits at position (n - 1) * q of the sorted values
(counted from 0), interpolating between the two neighbours. The first pass
counts the rows and sketches every column; each sketch names two values that
the wanted ranks must lie between. The second step counts the values below
that bracket together and those inside it one by one, which finds the ranks
exactly. A bracket holds a few rows in ten thousand, or equal values, which
count once. Only rows inside a bracket are grouped by value.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A sketch is off by at most one rank in so many.
ACCURACY = 10000


def quantiles_and_rows(
    df: DataFrame, cols: list[str], probs: list[float], accuracy: int = ACCURACY
) -> tuple[dict[tuple[str, float], float | None], int]:
    """{(column, q): quantile} for every column and probability, None for an empty column, and the number of rows."""
    margin = 3 / accuracy
    cuts = [min(1.0, max(0.0, q + side)) for q in probs for side in (-margin, margin)]
    values = [F.col(c).cast("double") for c in cols]
    sketches = [F.percentile_approx(v, cuts, accuracy) for v in values]
    rows, *first = df.agg(F.count("*"), *map(F.count, values), *sketches).first()
    found: dict[tuple[str, float], float | None] = {(c, q): None for c in cols for q in probs}
    wanted = []
    for i, c in enumerate(cols):
        for j, q in enumerate(probs if first[i] else ()):
            # The bracket's ends are open at the first and last value, and where all values are few.
            low, high = first[len(cols) + i][2 * j : 2 * j + 2]
            few = first[i] <= accuracy
            open_low, open_high = few or cuts[2 * j] == 0, few or cuts[2 * j + 1] == 1
            wanted.append(((c, q), (first[i] - 1) * q, None if open_low else low, None if open_high else high))
    if wanted:
        for (key, position, _, _), (low, high) in zip(wanted, _values_at(df, wanted)):
            share = position - math.floor(position)
            found[key] = low if share == 0 else low + share * (high - low)
    return found, rows


def _inside(low: float | None, high: float | None, value: Column) -> Column:
    inside = value.isNotNull() if low is None else value >= F.lit(low)
    return inside if high is None else inside & (value <= F.lit(high))


def near_wanted(df: DataFrame, wanted: list[tuple]) -> DataFrame:
    """(at, value): the values inside the bracket of each wanted position."""
    found = [(_inside(low, high, F.col(c).cast("double")), c) for (c, _), _, low, high in wanted]
    hits = [
        F.when(inside, F.struct(F.lit(at).alias("at"), F.col(c).cast("double").alias("value")))
        for at, (inside, c) in enumerate(found)
    ]
    rows = df.where(reduce(or_, [inside for inside, _ in found]))
    return rows.select(F.inline(F.array_compact(F.array(*hits))))


def _values_at(df: DataFrame, wanted: list[tuple]) -> list[tuple[float, float]]:
    """The values on either side of each wanted position, which lie inside its bracket."""
    lows = [F.lit(False) if low is None else F.col(c).cast("double") < F.lit(low) for (c, _), _, low, _ in wanted]
    below = df.agg(*map(F.count_if, lows)).first()
    counted = near_wanted(df, wanted).groupBy("at", "value").agg(F.count("*").alias("n"))
    before_all = F.get(F.array(*map(F.lit, below)), F.col("at"))
    running = before_all + F.sum("n").over(Window.partitionBy("at").orderBy("value"))
    ranked = counted.withColumn("through", running)

    def holds(places: list[int]) -> Column:
        place = F.get(F.array(*map(F.lit, places)), F.col("at"))
        return (F.col("through") > place) & (F.col("through") - F.col("n") <= place)

    before, after = holds([math.floor(w[1]) for w in wanted]), holds([math.ceil(w[1]) for w in wanted])
    found: dict[tuple[int, int], float] = {}
    for at, value, *sides in ranked.where(before | after).select("at", "value", before, after).collect():
        found.update({(at, side): value for side in (0, 1) if sides[side]})
    if len(found) < 2 * len(wanted):
        raise RuntimeError("a quantile lies outside the bracket that its sketch gave")
    return [(found[at, 0], found[at, 1]) for at in range(len(wanted))]


def exact_quantiles(df: DataFrame, cols: list[str], probs: list[float]) -> dict[tuple[str, float], float | None]:
    """{(column, q): quantile} for every column and probability; None for an empty column."""
    return quantiles_and_rows(df, cols, probs)[0]
