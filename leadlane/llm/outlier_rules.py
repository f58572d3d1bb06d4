"""Quality rules for documents: fixed limits, and robust outlier detection within each language and source.

Every document gets five counts. Those within the fixed limits become
points: logarithms of the counts and their ratios. Each group's centre and
covariance are those of the most compact part of its documents, found as the
minimum covariance determinant: starting from several first estimates, the
closest documents are kept, centre and covariance are taken anew from them,
and so on until nothing shrinks; the estimate with the smallest determinant
wins. A document too far from the centre by that covariance is rejected, so
unusual documents can't hide themselves by widening the spread.

Everything is a native expression or aggregate. Points are whole numbers, so
their sums are exact, and results don't depend on the order of rows.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlane.llm.common import free_prefix, scratch_table

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WINDOW_WORDS = 3

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Whole-number steps of a coordinate in one unit of it.
UNITS = 256
# Share of a group's documents that its estimate rests on.
CORE_SHARE = 0.75
# Sources with fewer documents in a language are judged together.
MIN_GROUP = 100
# Steps that every first estimate gets; the better one of each group then goes on to the end.
TRIAL_STEPS = 2
MAX_STEPS = 20
# Steps end once no group's log determinant falls by more.
SHRINKING = 0.01
# A group's documents are joined with its estimate in so many parts, as one group may hold a large share of all.
SALTS = 32
# Squared distances are ranked in steps of 1/32 of their logarithm.
DISTANCE_STEPS = 32
# Median squared distance of normally distributed points with five coordinates.
MEDIAN_SQUARE = 4.351
# Robust standard deviations that a document may lie away from its group's centre.
MAX_DISTANCE = 15.0


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to a value that is computed once, however often it is mentioned."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs twice or more."""

    def window(found: Column) -> Column:
        return F.transform(
            F.slice(found, 1, F.greatest(F.size(found) - (WINDOW_WORDS - 1), F.lit(0))),
            lambda word, at: F.struct(
                F.xxhash64(word, *[F.get(found, at + i) for i in range(1, WINDOW_WORDS)]).alias("hash"), at.alias("at")
            ),
        )

    def repeated(windows: Column) -> Column:
        same = F.filter(
            windows,
            lambda w, i: (w["hash"] == F.get(windows, i - 1)["hash"]) | (w["hash"] == F.get(windows, i + 1)["hash"]),
        )
        places = F.transform(same, lambda w: F.array(*[w["at"] + i for i in range(WINDOW_WORDS)]))
        return F.size(F.array_distinct(F.flatten(places)))

    return _let(words, lambda found: _let(F.sort_array(window(found)), repeated))


def add_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the five counts of every whole text, all long; a null text counts as empty.

    n_words: runs of anything but ASCII white space. word_chars: their code
    points. n_symbols: characters that mark up or pad text. n_dup_lines: lines with a word that
    equal an earlier line. n_repeat_words: words in three-word windows that
    the text holds twice or more. Columns of these names are replaced.
    """
    own = f"{free_prefix(docs)}words"
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(rf"[^\x20\x09-\x0D]"))
    words = F.filter(F.split(whole, f"{SPACE}+"), lambda word: word != "")
    counted = docs.withColumn(own, words)
    return counted.withColumns(
        {
            "n_words": F.size(own).cast("long"),
            "word_chars": F.char_length(F.regexp_replace(whole, f"{SPACE}+", "")).cast("long"),
            "n_symbols": F.regexp_count(whole, F.lit(SYMBOLS)).cast("long"),
            "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
            "n_repeat_words": _repeated_words(F.col(own)).cast("long"),
        }
    ).drop(own)


def fails_limits() -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def _coordinates() -> list[Column]:
    """The transformed counts, each in units of the least standard deviation that it is taken to have.

    That unit keeps a count that is the same nearly everywhere from rejecting
    a document for a trifle, such as one repeated line.
    """
    words = F.greatest(F.col("n_words"), F.lit(1))
    scaled = (
        F.log(words) / 0.25,
        F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words) / 0.1,
        F.log1p(100 * F.col("n_symbols") / words) / 0.25,
        F.log1p(F.col("n_dup_lines")) / 0.25,
        F.log1p(4 * F.col("n_repeat_words") / words) / 0.25,
    )
    return [F.round(x * UNITS).cast("long") for x in scaled]


AXES = range(len(STATISTICS))
PAIRS = list(combinations_with_replacement(AXES, 2))


def _square(i: int, j: int) -> Column:
    return F.col(f"s{min(i, j)}{max(i, j)}")


def _estimate(sums: DataFrame, keys: list[str]) -> DataFrame:
    """Centre (m), inverse covariance (s) and log determinant (size) from each group's exact sums.

    The inverse comes from sweeping the matrix on every coordinate in turn.
    """
    n = F.col("n")
    now = sums.select(
        *keys,
        *[(F.col(f"m{i}") / n).alias(f"m{i}") for i in AXES],
        *[
            (F.col(f"s{i}{j}") / n - F.col(f"m{i}") / n * F.col(f"m{j}") / n + (i == j) * UNITS**2)
            .alias(f"s{i}{j}")
            for i, j in PAIRS
        ],
        F.lit(0.0).alias("size"),
    )
    kept = [*keys, *[f"m{i}" for i in AXES]]
    for k in AXES:
        pivot = _square(k, k)

        def swept(i: int, j: int) -> Column:
            if i == j == k:
                return -1 / pivot
            if k in (i, j):
                return _square(i, j) / pivot
            return _square(i, j) - _square(i, k) * _square(k, j) / pivot

        now = now.select(*kept, *[swept(i, j).alias(f"s{i}{j}") for i, j in PAIRS], (F.col("size") + F.log(pivot)).alias("size"))
    return now.select(*kept, *[(-F.col(f"s{i}{j}")).alias(f"s{i}{j}") for i, j in PAIRS], "size")


def _sums() -> list[Column]:
    """Exact sums of coordinates and of their products over a group's points."""
    return [
        F.count("*").alias("n"),
        *[F.sum(f"x{i}").alias(f"m{i}") for i in AXES],
        *[F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"s{i}{j}") for i, j in PAIRS],
    ]


def _squared_distance() -> Column:
    gap = [F.col(f"x{i}") - F.col(f"m{i}") for i in AXES]
    return sum((1 + (i != j)) * F.col(f"s{i}{j}") * gap[i] * gap[j] for i, j in PAIRS)


def _first_estimates(points: DataFrame) -> DataFrame:
    """Two starts for each group: medians with the quartiles' spread, and all its points."""
    quartiles = points.groupBy("group").agg(*[F.percentile(f"x{i}", [0.25, 0.5, 0.75]).alias(f"q{i}") for i in AXES])
    # The quartiles of a normal distribution lie 1.349 standard deviations apart.
    spread = [((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349) ** 2 + UNITS**2 for i in AXES]
    middle = quartiles.select(
        "group",
        F.lit("quartiles").alias("start"),
        *[F.col(f"q{i}")[1].alias(f"m{i}") for i in AXES],
        *[(1 / spread[i] if i == j else F.lit(0.0)).alias(f"s{i}{j}") for i, j in PAIRS],
        F.lit(float("inf")).alias("size"),
    )
    whole = points.groupBy("group").agg(*_sums()).withColumn("start", F.lit("all"))
    return middle.unionByName(_estimate(whole, ["group", "start"]).withColumn("size", F.lit(float("inf"))))


def _join_groups(rows: DataFrame, groups: DataFrame, how: str = "inner") -> DataFrame:
    """Rows with what ``groups`` says of their group; no task of the join gets all rows of a large one."""
    dealt = groups.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.join(dealt, ["group", "salt"], how)


def _ranked(points: DataFrame, estimates: DataFrame) -> DataFrame:
    """Sums of each group's points by step of their distance, with the points before the step and in all."""
    step = F.floor(F.log(F.greatest(_squared_distance(), F.lit(1e-6))) * DISTANCE_STEPS).alias("step")
    steps = _join_groups(points, estimates).groupBy("group", "start", step).agg(*_sums())
    whole = Window.partitionBy("group", "start")
    before = whole.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    return steps.select("*", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), F.sum("n").over(whole).alias("all"))


def compact_estimates(points: DataFrame) -> DataFrame:
    """Centre and scaled inverse covariance of each group's most compact part.

    ``points`` has a column ``group``, whole-number coordinates x0, x1, ...
    and ``salt``, which deals each group into SALTS parts, numbered from 0.
    Each step is one aggregate that returns a few hundred rows per group; no
    group's points come together in one task. The estimates are scaled so
    that the median distance is that of normally distributed points.
    """
    best = _first_estimates(points)
    for step in range(MAX_STEPS):
        old = scratch_table(best, "estimates")
        core = _ranked(points, old).where(F.col("before") < F.col("all") * CORE_SHARE)
        totals = core.groupBy("group", "start").agg(*[F.sum(c).alias(c) for c in core.columns[3:-2]])
        best = scratch_table(_estimate(totals, ["group", "start"]), "estimates")
        if step + 1 == TRIAL_STEPS:
            every = F.struct(*best.columns)
            best = best.groupBy("group").agg(F.min_by(every, F.struct("size", "start")).alias("best")).select("best.*")
        elif step + 1 > TRIAL_STEPS:
            before = old.select("group", F.col("size").alias("old"))
            if best.join(before, "group").where(F.col("size") < F.col("old") - SHRINKING).isEmpty():
                break
    half = _ranked(points, best).where(F.col("before") < F.col("all") / 2).groupBy("group").agg(F.max("step").alias("half"))
    scale = MEDIAN_SQUARE / F.exp((F.col("half") + 0.5) / DISTANCE_STEPS)
    return best.join(half, "group").select(
        "group", *[f"m{i}" for i in AXES], *[(F.col(f"s{i}{j}") * scale).alias(f"s{i}{j}") for i, j in PAIRS]
    )


def judge_documents(
    counted: DataFrame, language: str = "lang", source: str = "source", max_distance: float = MAX_DISTANCE
) -> DataFrame:
    """Add base_failed, distance and kept to documents that have the five counts.

    base_failed says that a fixed limit is broken. The others are compared
    with their language and source; sources with fewer than MIN_GROUP such
    documents in a language form one group. distance is in robust standard
    deviations, null where a limit is broken. kept is false for broken limits
    and for distances above the maximum. Null languages and sources are
    values of their own; repeated rows count each time; an empty table gives
    an empty one. Columns of the three names are replaced, all others kept.
    """
    kept = [c for c in counted.columns if c.lower() not in ("base_failed", "distance", "kept")]
    rows = counted.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
        fails_limits().alias("base_failed"),
        F.struct(F.col(language).alias("language"), F.col(source).alias("source")).alias("group"),
        (F.monotonically_increasing_id() % SALTS).cast("int").alias("salt"),
        *[x.alias(f"x{i}") for i, x in enumerate(_coordinates())],
    )
    rows = scratch_table(rows, "document-points")
    sizes = rows.where("NOT base_failed").groupBy("group").agg(F.count("*").alias("size"))
    small = sizes.where(F.col("size") < MIN_GROUP).select("group", F.lit(True).alias("small"))
    pooled = F.struct(F.col("group.language"), F.lit(None).cast(counted.schema[source].dataType).alias("source"))
    group = F.struct(
        F.coalesce("small", F.lit(False)).alias("pooled"), F.when(F.col("small"), pooled).otherwise(F.col("group")).alias("of")
    )
    rows = _join_groups(rows, small, "left").withColumn("group", group).drop("small")
    estimates = compact_estimates(rows.where("NOT base_failed").select("group", "salt", *[f"x{i}" for i in AXES]))
    distance = F.when(~F.col("base_failed"), F.sqrt(F.greatest(_squared_distance(), F.lit(0.0))))
    judged = _join_groups(rows, estimates, "left").select("row", "base_failed", distance.alias("distance"))
    return judged.select(
        "row.*", "base_failed", "distance", F.coalesce(F.col("distance") <= max_distance, F.lit(False)).alias("kept")
    )
