"""Mixing sources to target weights by entropy balancing (Hainmueller, 2012).

Among all sampling rates that give each source its target word count, entropy balancing picks
those closest in relative entropy to sampling every document once. They have the form
``rate = min(max_copies, exp(tilt * size))``, with one dual variable ``tilt`` per source.

Only built-in Spark functions are used. Texts are scanned once to count their words. The solver
works on document counts by source and size, and no per-source data is collected to the driver.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    desc,
    exp,
    explode,
    format_string,
    greatest,
    least,
    lit,
    log,
    pmod,
    regexp_count,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from stayframe.llm.batches import column, text_or_empty
from stayframe.llm.ordering import with_global_position
from stayframe.llm.scratch import broadcast_if_small, store
from stayframe.llm.words import WORD_PATTERN
from stayframe.operators.joins import join_null_safe

# Adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]

MAX_NEWTON_STEPS = 100

# Salt buckets for ranking documents with the same source and size, which duplicates can skew.
_NUM_SALTS = 1024


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name. The ``None`` key matches documents with a null source."""

    def add_weights(sources: DataFrame) -> DataFrame:
        source = col("source")
        cases = [
            when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(float(default))))

    return add_weights


def cyclic_weights(cycle: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources, ordered by code point with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weights = array(*[lit(float(weight)) for weight in cycle])
        ordered = with_global_position(sources, asc_nulls_last("source"))
        weight_index = (col("position") % len(cycle)).cast("int")
        return ordered.withColumn("weight", weights[weight_index]).drop("position")

    return add_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_copies: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``, ``rate`` and
    ``copies`` for every row. ``budget`` times the total word count is allocated to the sources by
    weight. Each target is capped at ``max_copies`` times its source's size, and the excess is
    redistributed to the other sources. A source's sampled word count differs from its target by
    at most about half its longest document.

    A null text has size 0, and a document of size 0 is included once unless its source has zero
    weight. Null is treated as a separate source. Ties in size are broken by a hash of the id, so
    the result is deterministic regardless of partitioning. Duplicate rows are separate documents,
    an empty input returns no rows, and other columns are ignored.
    """
    doc_sizes = store(
        docs.select(
            column(id_col).alias("doc_id"),
            column(source_col).alias("source"),
            _word_count(text_col).alias("size"),
            pmod(xxhash64(column(id_col)), lit(_NUM_SALTS)).alias("salt"),
        )
    )
    strata = store(
        doc_sizes.groupBy("source", "size").agg(count("*").alias("documents"))
    )
    source_size = F.sum(col("size") * col("documents")).alias("source_size")
    sources = store(weighting(strata.groupBy("source").agg(source_size)))
    targets = _compute_capped_targets(sources, budget, max_copies)
    tilts = _solve_dual(strata, targets, max_copies)
    rates = join_null_safe(strata, tilts, ["source"], "inner").withColumn(
        "rate", _sampling_rate(max_copies)
    )
    return _round_rates_to_copies(doc_sizes, rates).select(
        "doc_id", "source", "size", "source_size", "target", "rate", "copies"
    )


def apply_mix(
    docs: DataFrame,
    plan: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Repeat or drop each row of ``docs`` according to ``plan``, keeping the same columns.

    Rows with the same id, source and size are indistinguishable, so each gets their mean number
    of copies, rounded. The join is null-safe.
    """
    stratum_hash = xxhash64("source", "size").alias("kind")
    copies = F.round(avg("copies")).cast("int").alias("copies")
    resampled = store(
        plan.groupBy("doc_id", stratum_hash).agg(copies).filter("copies != 1")
    )
    join_condition = [
        docs[id_col].eqNullSafe(resampled["doc_id"]),
        xxhash64(column(source_col), _word_count(text_col)) == resampled["kind"],
    ]
    repeats = array_repeat(lit(True), coalesce(resampled["copies"], lit(1)))
    return (
        docs.join(broadcast_if_small(resampled), join_condition, "left")
        .select(struct(docs["*"]).alias("row"), explode(repeats))
        .select("row.*")
    )


def _word_count(text_col: str) -> Column:
    return regexp_count(text_or_empty(text_col), lit(WORD_PATTERN)).cast("long")


def _compute_capped_targets(
    sources: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Allocate the word budget by weight, redistributing the excess from capped sources."""
    cap = col("source_size") * float(max_copies)
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= cap)
        remaining_words, remaining_weight = sources.agg(
            budget * F.sum("source_size") - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not remaining_weight
            or remaining_words / remaining_weight <= words_per_weight
        ):
            return sources.withColumn("target", least(cap, weight * words_per_weight))
        words_per_weight = remaining_words / remaining_weight


def _sampling_rate(max_copies: int) -> Column:
    exponent = col("tilt") * col("size")
    return (
        when(col("size") == 0, (col("weight") > 0).cast("double"))
        .when(exponent >= math.log(max_copies), float(max_copies))
        .otherwise(exp(exponent))
    )


def _solve_dual(strata: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """Solve for each source's ``tilt`` using Newton's method.

    Each document belongs to one source, so the dual's Hessian is diagonal and one aggregation gives
    the gradient and curvature for all sources. Steps are taken on the log of the word count,
    which is nearly linear in the tilt. The cap makes it non-smooth, so the solver falls back to
    bisection when a step leaves the interval that brackets the solution.
    """
    source_cols = ["source", "source_size", "weight", "target"]
    tilt = col("tilt")
    target = col("target")
    words = col("words")
    rate = _sampling_rate(max_copies)
    stratum_words = col("documents") * col("size") * rate
    stratum_curvature = when(rate < max_copies, stratum_words * col("size"))

    converged = F.abs(words - target) <= greatest(lit(0.01), target * 1e-9)
    low = when(words < target, tilt).otherwise(col("low"))
    high = when(words > target, tilt).otherwise(col("high"))
    newton = tilt + log(try_divide(target, words)) * try_divide(words, col("curvature"))
    next_tilt = (
        when(converged, tilt)
        .when(newton.between(low, high), newton)
        .otherwise((low + high) / 2)
    )

    # A source whose target is zero or at its cap has an infinite tilt. Every other tilt is
    # bracketed by the solutions for the case where all documents have a single word.
    state = targets.select(
        *source_cols,
        when(target <= 0, -math.inf)
        .when(target >= max_copies * col("source_size"), math.inf)
        .otherwise(0.0)
        .alias("tilt"),
        (least(lit(0.0), log(try_divide(target, col("source_size")))) - 1).alias("low"),
        lit(math.log(max_copies)).alias("high"),
    )
    for _ in range(MAX_NEWTON_STEPS):
        source_totals = store(
            join_null_safe(strata, state, ["source"], "inner")
            .groupBy(*state.columns)
            .agg(
                F.sum(stratum_words).alias("words"),
                F.sum(stratum_curvature).alias("curvature"),
            )
        )
        if source_totals.filter(~converged).isEmpty():
            return source_totals.select(*source_cols, "tilt")
        state = source_totals.select(
            *source_cols,
            _round_significant_digits(next_tilt).alias("tilt"),
            low.alias("low"),
            high.alias("high"),
        )
    raise ArithmeticError(f"the rates did not converge in {MAX_NEWTON_STEPS} steps")


def _round_significant_digits(value: Column) -> Column:
    """Round to 11 significant digits to mask Spark's nondeterministic summation order."""
    return format_string("%.10e", value).cast("double")


def _round_rates_to_copies(doc_sizes: DataFrame, rates: DataFrame) -> DataFrame:
    """Round rates to ``copies`` by systematic sampling per source, longest document first.

    A document's copy count is the increase in the rounded cumulative sum of rates at its row.
    To avoid a window over all of a source's documents, the sum is built from three levels: larger
    sizes, earlier salts of the same size, and earlier documents of the same salt.
    """
    rate = col("rate").cast("decimal(16,12)")
    size_window = Window.partitionBy("source").orderBy(desc("size"))
    stratum_copies = rate * col("documents").cast("decimal(14,0)")
    start = (
        F.sum(stratum_copies).over(size_window).cast("decimal(30,12)") - stratum_copies
    ) % 1
    strata = store(rates.withColumn("start", start))

    salt_window = Window.partitionBy("source", "size").orderBy("salt")
    offset = F.sum("count").over(salt_window) - col("count")
    bucket_keys = ["source", "size", "salt"]
    offsets = (
        doc_sizes.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, offset.alias("skipped"))
    )
    buckets = join_null_safe(offsets, strata, ["source", "size"], "inner")

    doc_window = Window.partitionBy(*bucket_keys).orderBy(xxhash64("doc_id"), "doc_id")
    ranked = doc_sizes.withColumn("place", row_number().over(doc_window))
    running_sum = col("start") + rate * (col("skipped") + col("place")).cast(
        "decimal(14,0)"
    )
    copies = (F.round(running_sum) - F.round(running_sum - rate)).cast("long")
    return join_null_safe(ranked, buckets, bucket_keys, "inner").withColumn(
        "copies", copies
    )
