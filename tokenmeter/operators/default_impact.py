"""Count the users each saved default budget would deny, without a cross join.

Each cost is replaced by its rank among the limits for its period, so a limit allows a prefix of
the ranks. As in a Fenwick tree, any prefix decomposes into a few aligned blocks whose sizes are
powers of two. Users are counted per combination of three blocks (one per period), and each default
sums the combinations that cover its prefixes. This needs only an equi-join, whose size grows with
the logarithm of the number of defaults.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenmeter.functions.arithmetic import sum_or_zero
from tokenmeter.functions.periods import COST_COLUMNS, LIMIT_COLUMNS, PERIODS
from tokenmeter.operators.budgets import unbudgeted_users
from tokenmeter.operators.skew import with_skew_safe_windows
from tokenmeter.operators.usage import drop_null_requesters
from tokenmeter.sources.folders import checkpointed

_PERIOD_NAMES = [period.name for period in PERIODS]


def default_budget_impact(
    costs: DataFrame, configs: DataFrame, defaults: DataFrame
) -> DataFrame:
    """Count the users without a custom budget that each default would deny, by violated period."""
    ranked = _rank_costs_and_limits(
        unbudgeted_users(drop_null_requesters(costs), configs.filter("is_custom")),
        defaults,
    )
    num_bits = defaults.count().bit_length()

    user_counts = ranked.filter(F.isnull("default_id")).groupBy(*_PERIOD_NAMES).count()
    # Apply only the first ``checks`` limits; the remaining periods allow every rank.
    allowed_blocks = ranked.filter(F.isnotnull("default_id")).withColumn(
        "checks", F.explode(F.lit(list(range(len(PERIODS) + 1))))
    )
    for i, name in enumerate(_PERIOD_NAMES):
        upper_bound = F.coalesce(
            F.when(F.col("checks") > i, F.col(name)), F.lit(1 << num_bits)
        )
        allowed_blocks = allowed_blocks.withColumn(
            name, _explode_bit_prefixes(upper_bound, num_bits, where_bit_is=1)
        )
        user_counts = user_counts.withColumn(
            name, _explode_bit_prefixes(F.col(name), num_bits, where_bit_is=0)
        )
    block_counts = user_counts.groupBy(*_PERIOD_NAMES).agg(
        F.sum("count").alias("count")
    )

    allowed_counts = [
        sum_or_zero(F.when(F.col("checks") == num_checks, F.col("count")))
        for num_checks in range(len(PERIODS) + 1)
    ]
    period_counts = zip(_PERIOD_NAMES, allowed_counts, allowed_counts[1:])
    return (
        allowed_blocks.join(block_counts, _PERIOD_NAMES, "left")
        .groupBy("default_id")
        .agg(
            allowed_counts[0].alias("follower_count"),
            *(
                (before - after).alias(f"denied_{name}")
                for name, before, after in period_counts
            ),
            allowed_counts[-1].alias("allowed_count"),
        )
    )


def _rank_costs_and_limits(user_spend: DataFrame, defaults: DataFrame) -> DataFrame:
    """Rank user costs and default limits per period. A cost is within any higher-ranked limit.

    A zero limit has rank 0, so it denies every cost. A null limit has a null rank.
    """
    costs = user_spend.select("requester", F.posexplode(F.array(*COST_COLUMNS)))
    limits = defaults.select(
        F.col("id").alias("default_id"), F.posexplode(F.array(*LIMIT_COLUMNS))
    )
    amounts = costs.unionByName(limits, allowMissingColumns=True)
    is_limit = F.isnotnull("default_id")
    ranked = with_skew_safe_windows(
        amounts,
        ["pos"],
        ["col", "default_id", "requester"],
        {"rank": is_limit.cast("long")},
    )
    rank = F.when(~is_limit | (F.col("col") != 0), F.col("rank")).when(
        F.col("col") == 0, 0
    )
    rank_cols = (
        F.max(F.when(F.col("pos") == i, rank)).alias(name)
        for i, name in enumerate(_PERIOD_NAMES)
    )
    return checkpointed(ranked.groupBy("requester", "default_id").agg(*rank_cols))


def _explode_bit_prefixes(rank: Column, num_bits: int, where_bit_is: int) -> Column:
    """Emit a (bit position, higher bits) row for each bit of ``rank`` equal to ``where_bit_is``.

    One rank is less than another if and only if it has a 0 at some position where the other has a
    1 and all higher bits match. There is at most one such position.
    """
    blocks = [
        F.when(
            F.bit_get(rank, F.lit(bit_pos)) == where_bit_is,
            F.struct(
                F.lit(bit_pos).alias("level"),
                F.shiftright(rank, bit_pos + 1).alias("above"),
            ),
        )
        for bit_pos in range(num_bits + 1)
    ]
    return F.explode_outer(F.array_compact(F.array(*blocks)))
