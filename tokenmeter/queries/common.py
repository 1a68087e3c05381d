"""Table access helpers shared by the built-in queries."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenmeter.operators import costs
from tokenmeter.sources.folders import new_run_folder
from tokenmeter.sources.schemas import ENDPOINT_PRICES, GATEWAY_USAGE, IDENTITIES, Table
from tokenmeter.sources.state import StateStore, open_tables


def read(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read the given tables from ``data_dir`` and validate them against their declared schemas."""
    return list(map(open_tables(spark, data_dir).read, tables))


def filter_by_emails(
    df: DataFrame, column: str, emails: Sequence[str] | None
) -> DataFrame:
    """Filter ``column`` to ``emails``, if given. The predicate is pushed down to the scan."""
    return df if emails is None else df.filter(F.col(column).isin(list(emails)))


def read_users(
    spark: SparkSession, data_dir: str, users: Sequence[str] | None
) -> DataFrame:
    """Return one ``email`` row per given user, even if unknown, or all identities if None."""
    if users is None:
        return read(spark, data_dir, IDENTITIES)[0]
    emails = F.lit(sorted(set(users))).cast("array<string>")
    return spark.range(1).select(F.explode(emails).alias("email"))


def create_state_store(spark: SparkSession, data_dir: str) -> StateStore:
    """Create a state store in a new directory, with the ``data_dir`` tables as initial state."""
    return StateStore(open_tables(spark, data_dir), new_run_folder(spark))


def read_user_costs(spark: SparkSession, data_dir: str, as_of: datetime) -> DataFrame:
    """Return each requester's cost per window at ``as_of``."""
    return costs.user_costs(
        *read(spark, data_dir, GATEWAY_USAGE, ENDPOINT_PRICES), as_of
    )


def read_daily_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requester's cost per active day."""
    return costs.daily_costs(*read(spark, data_dir, GATEWAY_USAGE, ENDPOINT_PRICES))
