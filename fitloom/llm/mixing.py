"""Mix sources to target weights by entropy balancing (Hainmueller, 2012), using only built-in Spark functions.

Each document gets a sampling rate between 0 and a cap such that every source reaches its target word count.
Among all such rates, we choose those that minimise relative entropy to sampling each document once. They have the
form ``min(cap, exp(tilt * size))`` with one tilt parameter per source, and the tilts minimise a convex dual function.

Per-source state stays in DataFrames throughout, so there is no limit on the number of sources.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    exp,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    log1p,
    max_by,
    monotonically_increasing_id,
    nullif,
    rint,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fitloom.functions.draws import uniform
from fitloom.functions.numeric import as_column
from fitloom.llm.tables import pack_row_struct
from fitloom.operators.ordered import with_row_number, with_running_total
from fitloom.operators.partitioning import reliable_checkpoint, join_lookup

# Newton's method stops within this relative tolerance of a target, or within half a word. Rounding covers the residual.
RELATIVE_TOLERANCE = 1e-6
MAX_NEWTON_STEPS = 200

# DataFrames read on every Newton iteration are coalesced to about this many rows per partition.
ROWS_PER_TASK = 500_000

MIX_COLUMNS = ["size", "source_size", "target", "rate", "copies"]


def compute_mix_rates(
    docs: DataFrame,
    size: Column | str,
    weights: Sequence[float],
    budget: float = 1.0,
    max_copies: int = 3,
    id_column: str = "doc_id",
    source: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Compute each document's sampling rate and copy count so that every source approximates its target size.

    Sources are sorted by code point with nulls last, assigned ``weights`` round-robin, and share ``budget`` times the
    total size. Each target is capped at ``max_copies`` times its source's size, and the excess is redistributed.

    Returns one row per input row: the original columns nested in the ``row`` struct to avoid name collisions, plus
    ``size``, ``source_size``, ``target``, ``rate`` and ``copies`` (the rate rounded down or up). Each source's sampled
    size is within half a document of its target. Copy counts depend only on ``seed`` and the row values.

    Null sizes are treated as 0, and documents of size 0 get one copy. Rows with the same id (including null), source
    and size count as separate documents. They are rounded the same way unless their source reaches its target partway
    through them, in which case only as many as needed are rounded up. Empty input returns no rows.
    """
    if min(weights, default=0) <= 0 or budget <= 0 or max_copies < 1:
        raise ValueError(
            "the weights and the budget must be positive, and at least one copy must be allowed"
        )
    name = col(source).cast("string")
    key = struct(name.isNull().alias("is_null"), coalesce(name, lit("")).alias("name"))
    packed_df = pack_row_struct(
        docs,
        source=key,
        size=coalesce(as_column(size).cast("bigint"), lit(0)),
        id=col(id_column),
    )
    packed_df = packed_df.withColumn(
        "draw", uniform(seed, "mix", ["id", "source", "size"])
    )

    sizes_df = reliable_checkpoint(packed_df.select("source", "size", "draw"))
    histogram = reliable_checkpoint(
        sizes_df.groupBy("source", "size").agg(F.sum("size").alias("words"))
    )
    num_partitions = histogram.count() // ROWS_PER_TASK + 1
    histogram = histogram.coalesce(num_partitions)
    sources = _with_targets(
        reliable_checkpoint(
            _weighted_sources(histogram, weights).coalesce(num_partitions)
        ),
        budget,
        max_copies,
    )
    sources = reliable_checkpoint(
        _with_cutoffs(
            _with_tilts(sources, histogram, max_copies, num_partitions),
            sizes_df,
            max_copies,
        )
    )

    rates_df = _with_rates(join_lookup(packed_df, sources, ["source"]), max_copies)
    is_within_cutoff = coalesce(col("priority") <= col("cutoff"), lit(False))
    if sources.dropna(subset="quota").isEmpty():
        return _round_rates_to_copies(rates_df, is_within_cutoff)
    is_tied = col("quota").isNotNull() & col("priority").eqNullSafe(col("cutoff"))
    tied_df = _round_rates_to_copies(
        _with_tiebreak_ranks(rates_df.filter(is_tied)), col("place") <= col("quota")
    )
    return _round_rates_to_copies(rates_df.filter(~is_tied), is_within_cutoff).union(
        tied_df
    )


def resample_documents(rates_df: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each original row ``copies`` times, as set by ``compute_mix_rates``."""
    return rates_df.select("row", explode(array_repeat(lit(0), col("copies")))).select(
        "row.*"
    )


def _weighted_sources(histogram: DataFrame, weights: Sequence[float]) -> DataFrame:
    sources = histogram.groupBy("source").agg(
        F.sum("words").alias("source_size"),
        F.min(nullif("size", lit(0))).alias("least_size"),
    )
    partitioned_df = reliable_checkpoint(
        sources.repartitionByRange("source").withColumn("range", spark_partition_id())
    )
    ranked_df = with_row_number(
        partitioned_df, [], ["source"], "place", [[col("range")]]
    )
    weight = get(
        lit([float(weight) for weight in weights]),
        ((col("place") - 1) % len(weights)).cast("int"),
    )
    return ranked_df.select(
        "source", "source_size", "least_size", weight.alias("weight")
    )


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add targets by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    cap = col("source_size") * float(max_copies)
    level = 0.0
    while True:
        is_capped = cap <= col("weight") * level
        remaining_budget = F.sum("source_size") * budget - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            remaining_budget / F.sum(when(~is_capped, col("weight")))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", least(cap, col("weight") * level)).drop(
                "weight"
            )
        level = next_level


def _with_tilts(
    sources: DataFrame, histogram: DataFrame, max_copies: int, num_partitions: int
) -> DataFrame:
    """Solve for each source's tilt using Newton's method on the dual.

    The Hessian is diagonal because each document has only one source. One aggregation per iteration computes each
    source's gradient (expected words minus target) and curvature. If a step would leave the bracket around the
    optimum, the solver falls back to bisection.
    """
    tilt, low, high, target, excess = map(
        col, ("tilt", "low", "high", "target", "excess")
    )
    max_tilt = (math.log(max_copies) + 1) / coalesce("least_size", lit(1))
    initial_tilt = when(target >= col("source_size") * max_copies, max_tilt).otherwise(
        0.0
    )
    state = sources.withColumns(
        {"tilt": initial_tilt, "low": lit(-math.inf), "high": max_tilt}
    ).drop("least_size")
    columns = state.columns

    expected_words = col("words") * _sampling_rate(max_copies)
    curvature = when(
        tilt * col("size") <= math.log(max_copies), expected_words * col("size")
    )
    has_converged = F.abs(excess) <= greatest(target * RELATIVE_TOLERANCE, lit(0.5))
    bracket = {
        "low": when(excess < 0, tilt).otherwise(low),
        "high": when(excess > 0, tilt).otherwise(high),
    }
    newton = tilt - try_divide(excess, "curvature")
    next_tilt = (
        when(has_converged, tilt)
        .when((newton > low) & (newton < high), newton)
        .otherwise((low + high) / 2)
    )
    for _ in range(MAX_NEWTON_STEPS):
        by_source = join_lookup(histogram, state.select(*columns), ["source"]).groupBy(
            *columns
        )
        sums = by_source.agg(
            (F.sum(expected_words) - target).alias("excess"),
            F.sum(curvature).alias("curvature"),
        )
        state = reliable_checkpoint(
            sums.withColumns(bracket)
            .withColumn("tilt", next_tilt)
            .coalesce(num_partitions)
        )
        if state.filter(~has_converged).isEmpty():
            return state.select("source", "source_size", "target", "tilt")
    raise ArithmeticError(f"the tilts didn't settle in {MAX_NEWTON_STEPS} steps")


def _sampling_rate(max_copies: int) -> Column:
    return least(exp(col("tilt") * col("size")), lit(float(max_copies)))


def _with_rates(df: DataFrame, max_copies: int) -> DataFrame:
    """Add the sampling rate and its Pareto sampling priority for rounding up, which is null for integer rates."""

    def log_odds(probability: Column) -> Column:
        return log(probability) - log1p(-probability)

    rates_df = df.withColumn("rate", _sampling_rate(max_copies))
    return rates_df.withColumn(
        "priority", log_odds(col("draw")) - log_odds(col("rate") % 1)
    )


def _with_cutoffs(
    sources: DataFrame, sizes_df: DataFrame, max_copies: int
) -> DataFrame:
    """Add the priority cutoff for rounding up that brings each source closest to its target.

    A document is rounded up with probability close to its rate's fractional part, while the total stays on target.
    If only some rows tied at the ``cutoff`` should be rounded up, ``quota`` holds their count. Otherwise it is null.
    """
    rates_df = _with_rates(join_lookup(sizes_df, sources, ["source"]), max_copies)
    floor_totals_df = rates_df.groupBy("source").agg(
        F.sum(floor("rate") * col("size")).alias("certain")
    )
    sources = reliable_checkpoint(sources.join(floor_totals_df, "source"))

    by_priority = rates_df.dropna(subset="priority").groupBy("source", "priority")
    candidates_df = by_priority.agg(
        F.sum("size").alias("words"), count("*").alias("tied")
    )
    # The probability density of priorities is at most 1/4, so these buckets split even the largest source finely.
    buckets = [[floor(col("priority") * 2**bits)] for bits in (5, 20)]
    candidates_df = with_running_total(
        candidates_df.withColumn("reached", col("words")),
        ["source"],
        ["priority"],
        "reached",
        buckets,
    )
    shortfall = col("target") - col("certain") - col("reached") + col("words")
    rows_needed = rint(shortfall * col("tied") / col("words"))
    quota = max_by(when(rows_needed < col("tied"), rows_needed), "priority").alias(
        "quota"
    )
    selected_df = join_lookup(candidates_df, sources, ["source"]).filter(
        rows_needed > 0
    )
    return sources.join(
        selected_df.groupBy("source").agg(F.max("priority").alias("cutoff"), quota),
        "source",
        "left",
    )


def _with_tiebreak_ranks(tied_df: DataFrame) -> DataFrame:
    """Rank rows within each source by a hash of their values, using a unique ``copy`` id to order duplicates."""
    sort_keys = {
        "digest": xxhash64(col("row").cast("string")),
        "copy": monotonically_increasing_id(),
    }
    partitioned_df = reliable_checkpoint(
        tied_df.withColumns(sort_keys)
    ).repartitionByRange("source", *sort_keys)
    partitioned_df = reliable_checkpoint(
        partitioned_df.withColumn("range", spark_partition_id())
    )
    return with_row_number(
        partitioned_df, ["source"], list(sort_keys), "place", [[col("range")]]
    )


def _round_rates_to_copies(rates_df: DataFrame, is_rounded_up: Column) -> DataFrame:
    copies = floor("rate").cast("int") + is_rounded_up.cast("int")
    return rates_df.withColumn("copies", copies).select("row", *MIX_COLUMNS)
