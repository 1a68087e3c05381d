"""Upsample and downsample documents so that each source has its target share of a training mix.

Sizes are summed per source, and each source's sampling rate is its target divided by its size. A
document is emitted ``floor(rate)`` times, plus once more if a hash of its id is below the rate's
fractional part. Only per-source totals are shuffled, so a skewed source adds no extra cost.

A null source is treated as its own source. A null or blank text has size 0, and a source of size 0
has rate 0. Rows with duplicate or null ids are counted separately but share a sampling decision.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenmeter.llm.frames import join_lookup
from tokenmeter.llm.words import WORD_PATTERN
from tokenmeter.operators.joins import null_safe_join
from tokenmeter.operators.skew import with_skew_safe_windows
from tokenmeter.sources.folders import checkpointed


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``size`` in words, checkpointed to read texts only once."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    return checkpointed(documents.select("doc_id", "source", size.alias("size")))


def assign_cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to sources sorted by code point, nulls last."""
    sources = sizes.select("source").distinct()
    ranked = with_skew_safe_windows(
        sources, [], [F.asc_nulls_last("source")], {"rank": F.lit(1)}
    )
    weight = F.lit([float(value) for value in cycle])[(F.col("rank") - 1) % len(cycle)]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    size_ratio: float = 1.0,
    max_rate: float = 3.0,
    seeds: Sequence[int] = range(16),
) -> DataFrame:
    """Compute ``source_size``, ``target``, sampling ``rate`` and ``seed`` for each ``source``.

    Args:
        sizes: The result of ``compute_document_sizes``, or the same columns with sizes in tokens.
        weights: One ``weight`` per ``source``. Sources without a positive weight are not sampled.
        size_ratio: The size of the mix relative to the corpus, allocated to sources by weight.
        max_rate: Caps each target at this multiple of its source size. The excess is
            redistributed to the other sources.
        seeds: Candidate seeds. Each source uses the one whose sample is closest to its target,
            with ties going to the smallest. With a single seed, a small source can miss its
            target by a few long documents.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = null_safe_join(
        totals, weights.select("source", "weight"), ["source"], "left"
    )
    rates = checkpointed(
        _compute_sampling_rates(weighted, size_ratio, max_rate).withColumn(
            "key", _source_key()
        )
    )
    sizes_with_rates = join_lookup(
        sizes.select("doc_id", "size", _source_key().alias("key")),
        rates.select("key", "rate", "target"),
        ["key"],
        "inner",
    )
    sampled_sizes = {
        seed: F.sum(F.col("size") * _copy_count(F.col("rate"), F.lit(seed)))
        for seed in seeds
    }
    seed_errors = [
        F.struct(
            F.abs(total - F.col("target")).alias("miss"), F.lit(seed).alias("seed")
        )
        for seed, total in sampled_sizes.items()
    ]
    best_seeds = sizes_with_rates.groupBy("key", "target").agg(
        F.array_min(F.array(*seed_errors))["seed"].alias("seed")
    )
    return checkpointed(rates.join(best_seeds.drop("target"), "key").drop("key"))


def with_copies(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the ``source_size`` and ``target`` of the row's source, and the row's ``copies``."""
    added_columns = ("source_size", "target", "copies")
    return _join_plan(documents.drop(*added_columns), plan).select(
        "row.*", *added_columns
    )


def mix_sources(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate or drop each row according to the plan, leaving its columns unchanged."""
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return _join_plan(documents, plan).select("row", copies).select("row.*")


def _compute_sampling_rates(
    sources: DataFrame, size_ratio: float, max_rate: float
) -> DataFrame:
    """Compute targets and rates by water-filling: equal size per weight, up to each source's cap.

    Sources are sorted by the level at which they reach their cap. Each gives a candidate level by
    assuming that earlier sources are capped and the others split the remaining budget. No
    candidate exceeds the true level and one equals it, so the maximum is the solution.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    size_cap = F.when(weight > 0, max_rate * F.col("source_size")).otherwise(0.0)
    cumulative = checkpointed(
        with_skew_safe_windows(
            sources,
            keys=[],
            order=[F.try_divide(size_cap, weight), "source"],
            running={"filled": size_cap, "weight_filled": weight},
            totals={"all_sizes": F.col("source_size"), "all_weights": weight},
        )
    )
    remaining_budget = size_ratio * F.col("all_sizes") - (F.col("filled") - size_cap)
    remaining_weight = F.col("all_weights") - (F.col("weight_filled") - weight)
    level = (
        cumulative.agg(F.max(F.try_divide(remaining_budget, remaining_weight))).first()[
            0
        ]
        or 0.0
    )
    target = F.least(level * weight, size_cap)
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    return cumulative.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def _join_plan(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Join each row to its source's plan, nesting the row in a struct to avoid name collisions."""
    rows = documents.select(
        F.struct("*").alias("row"), "doc_id", _source_key().alias("key")
    )
    joined = join_lookup(
        rows, plan.withColumn("key", _source_key()).drop("source"), ["key"], "left"
    )
    return joined.withColumn(
        "copies", F.coalesce(_copy_count(F.col("rate"), F.col("seed")), F.lit(0))
    )


def _source_key() -> Column:
    """Hash ``source`` to a non-null join key whose width is independent of the name's length."""
    return F.unhex(F.coalesce(F.sha2("source", 256), F.lit("")))


def _copy_count(rate: Column, seed: Column) -> Column:
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64(seed.cast("long"), "doc_id"), 11) / 2.0**53
    )
    return F.floor(rate) + (uniform_hash < rate - F.floor(rate)).cast("long")
