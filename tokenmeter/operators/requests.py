"""Change requests: write operations from administrators and clients, ordered by ``seq``.

The ``cause`` column holds the rejection reason, and is null for applied requests.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAVE_BUDGET = "save_budget"
DELETE_BUDGET = "delete_budget"
SAVE_DEFAULT_BUDGET = "save_default_budget"
RESOLVE_WARNING = "resolve_warning"
REGISTER_SESSION = "register_session"

_REQUIRED_ARGUMENTS = {
    SAVE_BUDGET: ["entity_id"],
    DELETE_BUDGET: ["budget_id"],
    SAVE_DEFAULT_BUDGET: [],
    RESOLVE_WARNING: ["warning_id"],
    REGISTER_SESSION: ["session_id", "caller"],
}


def filter_by_operation(requests: DataFrame, *operations: str) -> DataFrame:
    """Return the requests whose operation exactly matches one of ``operations``."""
    return requests.filter(F.col("operation").isin(*operations))


def validate_requests(changes: DataFrame, *operations: str) -> DataFrame:
    """Deduplicate requests for ``operations``; set ``cause`` if a required argument is missing."""
    causes = [
        F.when(
            (F.col("operation") == operation) & F.isnull(argument),
            f"missing_{argument}",
        )
        for operation in operations
        for argument in _REQUIRED_ARGUMENTS[operation]
    ]
    deduplicated = filter_by_operation(changes, *operations).distinct()
    return deduplicated.withColumn(
        "cause", F.coalesce(*causes, F.lit(None).cast("string"))
    )


def filter_applied(requests: DataFrame) -> DataFrame:
    """Return the requests that passed validation."""
    return requests.filter(F.col("cause").isNull())


def filter_rejected(requests: DataFrame) -> DataFrame:
    """Return the requests that failed validation."""
    return requests.filter(F.col("cause").isNotNull())


def drop_superseded_requests(
    requests: DataFrame, stored: DataFrame, key_col: str
) -> DataFrame:
    """Keep the latest request per key, unless a stored one has an equal or higher ``seq``."""
    latest = requests.groupBy(key_col).agg(
        F.max_by(F.struct("*"), "seq").alias("request")
    )
    high_water_marks = stored.groupBy(key_col).agg(F.max("seq").alias("filed_seq"))
    is_newer = F.isnull("filed_seq") | (F.col("request.seq") > F.col("filed_seq"))
    return (
        latest.join(high_water_marks, key_col, "left")
        .filter(is_newer)
        .select("request.*")
    )
