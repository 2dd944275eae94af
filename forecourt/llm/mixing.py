"""Resample sources to target weights by entropy balancing, using only DataFrame expressions.

Entropy balancing picks the per-document sampling rates r that are closest to 1: it minimises
the sum of ``r log r - r`` subject to each source's token constraint
``sum(r * size) = target`` and to ``r <= max_copies``. The solution is an exponential tilt,
``r = min(max_copies, exp(tilt * size))``, with one multiplier per source (Hainmueller, "Entropy
balancing for causal effects", 2012). Newton's method finds the multipliers on the convex dual,
whose gradient and Hessian are Spark aggregations. Rates are then rounded to integer copy counts.

The tilt affects long documents most: they are the first to be upsampled or dropped.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.support.documents import (
    KEY,
    key_columns,
    to_keyed_rows,
    deduplicate_by_key,
    restore_rows,
)
from forecourt.operators.joins import skew_join
from forecourt.operators.numbering import add_row_numbers
from forecourt.operators.scans import OrderedGroups, sum_before
from forecourt.storage.scratch import Workspace

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Relative token count error at which Newton's method stops; rounding corrects the remainder.
TOLERANCE = 1e-6
MAX_ITERATIONS = 100

# Sort key that decides which of a source's documents get an extra copy first.
_SAMPLING_ORDER = ("turn", *KEY, "serial")

# Adds a `weight` column to a DataFrame with one row per `source`.
WeightFunction = Callable[[DataFrame], DataFrame]


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that looks up weights by source name, falling back to ``default``."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("Weights must not be negative")

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = [
            F.when(F.col("source").eqNullSafe(name), w) for name, w in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(default)))

    return add_weights


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Return a function that assigns the weights in ``cycle`` to sources round-robin.

    Sources are sorted by code point, nulls last.
    """
    if not cycle or min(cycle) < 0:
        raise ValueError("Give at least one weight, and no negative one")

    def add_weights(sources: DataFrame) -> DataFrame:
        index = ((F.col("row_no") - 1) % len(cycle)).cast("int")
        numbered = add_row_numbers(sources, [F.col("source").asc_nulls_last()])
        return numbered.withColumn("weight", F.get(F.lit(list(cycle)), index)).drop(
            "row_no"
        )

    return add_weights


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a source mix.

    Attributes:
        weigher: Assigns the weights that determine each source's share of the tokens.
        share: The size of the mix, as a multiple of the corpus size.
        max_copies: Maximum copies per document. A source's target is capped at this multiple of
            its size, and the excess is redistributed to the other sources by weight.
        seed: Random seed for selecting the documents whose rate is rounded up.
    """

    weigher: WeightFunction
    share: float = 1.0
    max_copies: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.share < 0 or self.max_copies < 1:
            raise ValueError(
                "share must not be negative, and max_copies must be at least 1"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the copy count for each row of ``docs`` (``doc_id``, ``text``, ``source``).

    Returns ``doc_id``, ``source``, ``size`` (words, split on ASCII whitespace), ``source_size``,
    ``target`` (per source), ``rate`` and ``copies``, which is the rate rounded up or down. A source
    deviates from its target by less than the size of one of its documents, and usually far less.

    A null source is treated as its own source. Null or blank text has size 0 and is never sampled.
    Duplicate rows are planned individually, ids may be null, other columns are ignored, and empty
    input produces empty output. The result is deterministic.
    """
    columns = "doc_id", "source", "size", "source_size", "target", "rate", "copies"
    return _build_mix_plan(docs, config).select(*columns)


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row according to :func:`plan_mix`, adding a 1-based ``copy`` index.

    An input column named ``copy`` is replaced. Rows with the same id, text and source are treated
    as one document, whose copies are numbered consecutively.
    """
    key = [*KEY, "stratum"]
    counts = (
        _build_mix_plan(docs, config).groupBy(*key).agg(F.sum("copies").alias("copies"))
    )
    rows = deduplicate_by_key(
        to_keyed_rows(docs).withColumn("stratum", _stratum_key("row.source")), *key
    )
    sampled = rows.join(counts.filter("copies > 0"), key)
    return restore_rows(sampled, copy=F.explode(F.sequence(F.lit(1), "copies")))


def _stratum_key(source_col: str) -> Column:
    """Encode the source as a non-null join key."""
    return F.coalesce(F.concat(F.lit("="), source_col), F.lit(""))


def _build_mix_plan(docs: DataFrame, config: MixConfig) -> DataFrame:
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
    with Workspace(docs.sparkSession) as workspace:
        doc_sizes = workspace.store(
            docs.select(
                *key_columns(),
                "doc_id",
                "source",
                _stratum_key("source").alias("stratum"),
                size.alias("size"),
            )
        )
        # Documents with the same source and size share a rate, so the solver only needs counts.
        histogram = workspace.store(
            doc_sizes.groupBy("stratum", "source", "size").count()
        )
        sources = _with_token_targets(histogram, config, workspace)
        sources = _solve_tilts(histogram, sources, config.max_copies, workspace)

        rate = F.when(
            F.col("size") > 0, F.round(_sampling_rate(config.max_copies), 9)
        ).otherwise(0.0)
        tilts = sources.select("stratum", "source_size", "target", "tilt")
        doc_rates = skew_join(doc_sizes, tilts, "stratum").withColumn("rate", rate)
        return workspace.keep(_with_copy_counts(doc_rates, config.seed, workspace))


def _with_token_targets(
    histogram: DataFrame, config: MixConfig, workspace: Workspace
) -> DataFrame:
    """Return one row per source with its token target, ``min(scale * weight, cap)``.

    Uses water-filling: the scale increases until uncapped sources absorb the capped ones' excess.
    """
    source_sizes = histogram.groupBy("stratum", "source").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size"),
        F.min(F.nullifzero("size")).alias("smallest"),
    )
    sources = workspace.store(config.weigher(source_sizes))
    weight = F.col("weight").cast("double")
    cap = F.col("source_size") * config.max_copies
    scale, prev_n_capped = 0.0, None
    while True:
        is_capped = cap < scale * weight
        corpus_size, n_capped, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(scale * weight, cap.cast("double"))
            )
        scale = max(
            scale, (config.share * corpus_size - capped_tokens) / uncapped_weight
        )
        prev_n_capped = n_capped


def _sampling_rate(max_copies: int) -> Column:
    return F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_copies)))


def _solve_tilts(
    histogram: DataFrame, sources: DataFrame, max_copies: int, workspace: Workspace
) -> DataFrame:
    """Solve the dual problem for each source's tilt with a safeguarded Newton's method.

    The Hessian is diagonal, so all sources are updated in parallel. Steps are computed on the log
    token count, which is nearly linear in the tilt. A step that would leave the bracket around the
    root falls back to bisection.
    """
    tilt = F.col("tilt")
    target = F.col("target")
    tokens = F.col("tokens")
    # The tilt is infinite for a source that is excluded or sampled at the maximum rate.
    infinite_tilt = F.when(target <= 0, -math.inf).when(
        target >= F.col("source_size") * max_copies, math.inf
    )
    tilt_bound = 2 * F.try_divide(
        F.log(F.try_divide(target, "source_size")), "smallest"
    )
    state = sources.select(
        "stratum",
        "source_size",
        "target",
        F.coalesce(infinite_tilt, F.lit(0.0)).alias("tilt"),
        F.least(tilt_bound, F.lit(0.0)).alias("low"),
        F.greatest(tilt_bound, F.lit(0.0)).alias("high"),
        infinite_tilt.isNotNull().alias("solved"),
    )

    rate = _sampling_rate(max_copies)
    expected_tokens = rate * F.col("size") * F.col("count")
    curvature = _deterministic_sum(
        F.when(rate < max_copies, expected_tokens * F.col("size"))
    )
    solved = F.col("solved") | (
        F.abs(tokens - target) <= TOLERANCE * F.greatest(target, F.lit(1))
    )
    low = F.when(tokens < target, tilt).otherwise(F.col("low"))
    high = F.when(tokens > target, tilt).otherwise(F.col("high"))
    newton = tilt - F.try_divide(
        F.log(F.try_divide(tokens, target)) * tokens, "curvature"
    )
    step = F.when(solved, tilt).when((low < newton) & (newton < high), newton)
    update = {
        "tilt": step.otherwise((low + high) / 2),
        "low": low,
        "high": high,
        "solved": solved,
    }

    for _ in range(MAX_ITERATIONS):
        moments = (
            skew_join(histogram, state, "stratum")
            .groupBy(*state.columns)
            .agg(
                _deterministic_sum(expected_tokens).alias("tokens"),
                curvature.alias("curvature"),
            )
        )
        previous = state
        state = workspace.store(moments.withColumns(update).select(*state.columns))
        workspace.release(previous)
        if state.filter("NOT solved").isEmpty():
            return state
    raise ArithmeticError(
        f"Entropy balancing did not converge in {MAX_ITERATIONS} iterations"
    )


def _deterministic_sum(values: Column) -> Column:
    """Sum as decimals, so the result is reproducible regardless of row order."""
    return F.sum(values.cast("decimal(38, 9)")).cast("double")


def _with_copy_counts(
    doc_rates: DataFrame, seed: int, workspace: Workspace
) -> DataFrame:
    """Round all rates down, then round up in a random order until each source's target is met.

    The order comes from Pareto sampling, with the rate's fractional part as inclusion probability.
    The first pass stops short of the target, and the second fills the gap with smaller documents.
    """
    fraction = F.col("rate") - F.floor("rate")
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *KEY), 12) + 0.5) / 2.0**52
    pareto_key = F.try_divide(uniform / (1 - uniform) * (1 - fraction), fraction)
    rows = doc_rates.withColumns({"copies": F.floor("rate"), "turn": pareto_key})
    # Tiebreaker for duplicate rows. Materialised before use so that task retries cannot change it.
    rows = workspace.store(rows.withColumn("serial", F.monotonically_increasing_id()))

    gap = F.col("target") - F.sum(F.col("copies") * F.col("size"))
    sort_key = F.struct(*_SAMPLING_ORDER)
    cutoff = F.col("last")
    in_cutoff = (
        cutoff.isNull()
        | (sort_key < cutoff)
        | (sort_key == cutoff) & F.col("last_fits")
    )
    for min_fit_fraction in (1.0, 0.5):
        gaps = rows.groupBy("stratum", "target").agg(gap.alias("gap")).drop("target")
        with_gaps = skew_join(rows, workspace.store(gaps), "stratum")
        min_gap = F.col("size") * min_fit_fraction
        is_eligible = (F.col("copies") < F.col("rate")) & (min_gap <= F.col("gap"))
        cutoffs = workspace.store(
            _find_sampling_cutoffs(with_gaps.filter(is_eligible), min_gap, workspace)
        )
        rows = (
            skew_join(with_gaps, cutoffs, "stratum", how="left")
            .withColumn(
                "copies", F.col("copies") + (is_eligible & in_cutoff).cast("int")
            )
            .select(*rows.columns)
        )
    return rows


def _find_sampling_cutoffs(
    candidates: DataFrame, min_gap: Column, workspace: Workspace
) -> DataFrame:
    """Find, per source, the candidate at which the cumulative size first exceeds the gap.

    Returns its sort key (``last``) and whether it fits (``last_fits``). Sources whose candidates
    all fit are omitted. To avoid a full sort, sizes are summed per band of log(turn), and only the
    band containing the cutoff is sorted. For any rates, the density of log(turn) is at most 1/4,
    so even for the largest source a band holds only a fraction of one task's share of the rows.
    The band width does not affect the result.
    """
    bands_per_unit = int(
        candidates.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    banded = candidates.withColumn("band", F.floor(F.log("turn") * bands_per_unit))
    band_window = Window.partitionBy("stratum").orderBy("band")
    cutoff_bands = (
        banded.groupBy("stratum", "gap", "band")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(band_window) - F.col("words"))
        .filter("before <= gap AND gap < before + words")
        .select("stratum", "band", "before")
    )
    band_rows = workspace.store(
        skew_join(banded, workspace.store(cutoff_bands), "stratum", "band")
    )
    ordered_groups = OrderedGroups.sized_for(band_rows, ["stratum"], _SAMPLING_ORDER)
    prefix_sum = F.col("before") + F.col("in_band")
    gap = F.col("gap")
    return (
        ordered_groups.scan(band_rows, in_band=sum_before(F.col("size")))
        .filter((prefix_sum <= gap) & (gap < prefix_sum + F.col("size")))
        .withColumns(
            {
                "last": F.struct(*_SAMPLING_ORDER),
                "last_fits": prefix_sum + min_gap <= gap,
            }
        )
        .select("stratum", "last", "last_fits")
    )
