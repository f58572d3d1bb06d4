"""Mixing text sources to target weights by entropy balancing.

Among all document rates whose tokens meet the targets, entropy balancing
takes those closest to one copy each. They have the form exp(sum of the
multipliers of the groups that a document is in). The multipliers solve a
convex dual problem, by Newton steps whose sums Spark computes from the
tokens of each combination of groups. Rates are then rounded into copies.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlane.llm.common import free_prefix, scratch_table

MAX_COPIES = 3
# Rounding works on blocks of about so many documents of one source.
BLOCK_DOCS = 2000
TOLERANCE = 1e-6
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Number of words in a text: runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def capped_targets(sources: DataFrame, total: float, most: float = MAX_COPIES) -> DataFrame:
    """Share ``total`` tokens among ``sources (source, tokens, weight)`` by weight.

    No source gets more than ``most`` times its tokens; what it can't take is
    shared among the others by weight, until none is above. If all fill up,
    less than ``total`` is shared. Adds the column ``target``.
    """
    full = F.col("tokens") * F.lit(float(most))
    height = 0.0
    while True:
        # Sources that are full at this height of tokens per weight, and the others' weight.
        above = full > F.col("weight") * F.lit(height)
        taken, weight = sources.agg(
            F.sum(F.when(above, 0.0).otherwise(full)), F.sum(F.when(above, F.col("weight")).cast("double"))
        ).first()
        if not weight:
            return sources.withColumn("target", full)
        risen = max(0.0, (total - taken) / weight)
        if risen <= height:
            return sources.withColumn("target", F.least(full, F.col("weight") * F.lit(height)))
        height = risen


def balance_rates(cells: DataFrame, targets: dict[str, DataFrame], steps: int = 100) -> DataFrame:
    """Rates that bring the tokens of every group to its target.

    ``cells`` has the summed ``tokens`` of each combination of the grouping
    columns; ``targets`` has, per grouping column, a table (column, target).
    Each Newton step solves the dual in the multipliers of one grouping
    column. There the logarithm of a group's tokens is linear in the group's
    multiplier, so the step is the logarithm of target over tokens now,
    however far the target is. It starts from the multiplier 0, that is one
    copy of each document. Steps go on until every group is within TOLERANCE
    of its target. Groupings that contradict each other have no solution;
    after ``steps`` rounds over all columns that raises an error.

    Returns ``cells`` with ``rate``; a group with target 0 gets rate 0, and
    one without tokens or target keeps its rate.
    """
    now = cells.withColumn("_log", F.lit(0.0))
    for _ in range(steps):
        worst = 0.0
        for column, wanted in targets.items():
            sums = now.groupBy(column).agg(F.sum(F.col("tokens") * F.exp("_log")).alias("_now"))
            goal = wanted.select(F.col(column).alias("_group"), F.col("target").alias("_target"))
            step = sums.join(goal, F.col(column).eqNullSafe(F.col("_group"))).select(
                "_group",
                F.when(F.col("_target") <= 0, F.lit(float("-inf")))
                .when(F.col("_now") > 0, F.log(F.col("_target") / F.col("_now")))
                .otherwise(0.0)
                .alias("_step"),
            )
            now = scratch_table(
                now.join(step, F.col(column).eqNullSafe(F.col("_group")), "left")
                .withColumn("_log", F.col("_log") + F.coalesce("_step", F.lit(0.0)))
                .drop("_group", "_step"),
                "rates",
            )
            off = step.where(F.col("_step") > float("-inf")).agg(F.max(F.abs("_step"))).first()[0]
            worst = max(worst, off or 0.0)
        if worst < TOLERANCE:
            break
    else:
        raise ValueError(f"no rates meet all targets: after {steps} rounds a group is still {worst:.2g} off, in logarithm")
    return now.withColumn("rate", F.exp("_log")).drop("_log")


def round_to_copies(docs: DataFrame, most: int = MAX_COPIES) -> DataFrame:
    """Whole copies for ``docs (doc_id, source, size, rate, docs)`` that keep each source's tokens.

    Documents of a source are dealt by a hash of their id into blocks of
    bounded size. Each block goes from its largest document to its smallest
    and gives each the copies that bring the block's tokens closest to the
    rate, so the block ends within half a small document of it. ``docs`` is
    the number of documents of the source. Reruns give the same copies.
    """
    blocks = F.ceil(F.col("docs") / BLOCK_DOCS)
    keyed = docs.withColumn("_block", F.pmod(F.xxhash64(F.lit("copies"), "doc_id"), blocks)).drop("docs")
    dealt = keyed.repartition("source", "_block").sortWithinPartitions(
        "source", "_block", F.desc("size"), F.xxhash64("doc_id"), "doc_id"
    )
    dealt = dealt.withColumn("copies", F.lit(0).cast("long"))
    names, schema = dealt.columns, dealt.schema

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, owed = None, 0.0
        for batch in batches:
            copies = []
            for source, block, size, rate in zip(
                *(batch.column(c).to_pylist() for c in ("source", "_block", "size", "rate"))
            ):
                if (source, block) != at:
                    at, owed = (source, block), 0.0
                owed += size * rate
                n = min(most, max(0, round(owed / size))) if size else round(rate)
                owed -= n * size
                copies.append(n)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(copies, pa.int64())], names=names)

    return dealt.mapInArrow(run, schema).drop("_block")


def mix_sources(docs: DataFrame, weights: DataFrame, text: str = "text", most: int = MAX_COPIES) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target, rate, copies.

    The mix is as large as all documents together, shared among the sources by
    ``weights (source, weight)``, and takes no document more than ``most``
    times. A null source is a source of its own, a null text has size 0 and
    costs nothing, so it is taken as often as its source's rate says, rounded.
    Every source needs a positive weight, or an error names one that has
    none. An empty table gives no rows.
    """
    sizes = scratch_table(docs.select("doc_id", "source", word_count(text).alias("size")), "sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("tokens"), F.count("*").alias("docs"))
    weighed = weights.select(F.col("source").alias("_source"), "weight")
    totals = totals.join(weighed, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    totals = scratch_table(totals, "sources")
    unweighed = totals.where(~F.coalesce(F.col("weight") > 0, F.lit(False))).first()
    if unweighed:
        raise ValueError(f"source {unweighed['source']!r} has no positive weight")
    everything = totals.agg(F.sum("tokens")).first()[0] or 0
    targets = scratch_table(capped_targets(totals, everything, most), "targets")
    rates = balance_rates(targets, {"source": targets.select("source", "target")})
    rates = rates.select(F.col("source").alias("_source"), F.col("tokens").alias("source_size"), "target", F.least("rate", F.lit(float(most))).alias("rate"), "docs")
    rated = sizes.join(rates, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    return round_to_copies(rated, most)


def apply_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents as the mix takes them: each as often as its ``copies`` say, none for 0.

    Rows match the mix by doc_id; ids should be unique, and a null id matches
    no row of the mix, so such a document stays once.
    """
    copies = f"{free_prefix(docs)}copies"
    wanted = mix.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("copies").alias(copies))
    taken = docs.join(wanted, "doc_id", "left").withColumn(copies, F.coalesce(copies, F.lit(1)).cast("int"))
    return taken.withColumn(copies, F.explode(F.array_repeat(F.lit(0), F.col(copies)))).select(*docs.columns)
