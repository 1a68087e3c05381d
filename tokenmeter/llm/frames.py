"""DataFrame and column helpers shared by the corpus operators."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenmeter.operators.skew import salted_join

# Row limit for broadcasting a lookup table: about 10 MB with a few fixed-width columns.
BROADCAST_ROWS = 200_000

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: documents, labels, pages or embeddings."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size, unless it is already explicitly configured.

    Spark's 64 MB default suits short values. With whole documents, every task holds several
    copies of a batch in off-heap memory, which cannot be spilled.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "12m")


def sanitize_utf8(column: str = "text") -> Column:
    """Replace invalid UTF-8 bytes in a text column with the Unicode replacement character."""
    return F.make_valid_utf8(column).alias(column)


def join_lookup(
    fact_df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join ``fact_df`` to a narrow, materialized ``lookup_df`` that is unique on ``join_keys``.

    Triggers a count of the lookup. A small lookup is broadcast to avoid shuffling the fact table;
    a large one is joined with its hot keys salted.
    """
    if lookup_df.count() <= BROADCAST_ROWS:
        return fact_df.join(F.broadcast(lookup_df), list(join_keys), how)
    return salted_join(fact_df, lookup_df, join_keys, how)


def deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, with the maximum text. Rows with a null id are all kept.

    The duplicate check reads only the ids, so no text is shuffled if they are already unique.
    """
    with_id = documents.filter(F.col("doc_id").isNotNull())
    num_rows, num_ids = with_id.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if num_rows == num_ids:
        return documents
    max_text_row = F.max_by(
        F.struct(documents["*"]), F.coalesce("text", F.lit(""))
    ).alias("chosen")
    deduplicated = with_id.groupBy("doc_id").agg(max_text_row).select("chosen.*")
    return deduplicated.union(documents.filter(F.col("doc_id").isNull()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once; inside lambdas Spark recomputes each use."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def nested_literal(value: object, data_type: str) -> Column:
    """Build one literal from nested lists and dicts, in a single call regardless of size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
