"""Tests for reading source tables and validating them against their declared schemas."""

from decimal import Decimal
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.builders import FLAT_PRICE, request
from tests.compare import collect_sorted_rows
from tokenmeter.queries import spend
from tokenmeter.sources.folders import scratch_space, get_shared_folder
from tokenmeter.sources.schemas import ENDPOINT_PRICES, GATEWAY_USAGE, OTEL_METRICS
from tokenmeter.sources.sinks import write_new_table
from tokenmeter.sources.streams import read_stream
from tokenmeter.sources.tables import SchemaMismatch, Tables, read_table


@pytest.mark.parametrize(
    ("table", "damage", "message"),
    [
        (GATEWAY_USAGE, lambda df: df.drop("input_tokens"), "input_tokens is missing"),
        (
            GATEWAY_USAGE,
            lambda df: df.withColumn("event_time", F.lit("today")),
            "event_time is string, not timestamp",
        ),
        (
            OTEL_METRICS,
            lambda df: df.withColumn("sum", F.col("sum").dropFields("value")),
            "sum.value is missing",
        ),
    ],
)
def test_readers_reject_schema_mismatch(spark, frame, tmp_path, table, damage, message):
    damage(frame(table)).write.parquet(f"{tmp_path}/damaged")
    for read in (read_table, read_stream):
        with pytest.raises(SchemaMismatch, match=message):
            read(spark, table, f"{tmp_path}/damaged")


def test_missing_source_raises_path_not_found(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        spend.user_costs(spark, str(tmp_path))


def test_rejects_unknown_tables_and_missing_locations(spark):
    with pytest.raises(ValueError, match="unknown tables: gateway"):
        Tables(spark, {"gateway": "somewhere"})
    with pytest.raises(
        ValueError, match="no location was given for the table gateway_usage"
    ):
        Tables(spark, {}).read(GATEWAY_USAGE)


@pytest.mark.parametrize("file_format", ["parquet", "orc", "csv"])
def test_columns_are_resolved_by_name_in_every_format(
    spark, frame, tmp_path, file_format
):
    prices = frame(ENDPOINT_PRICES, FLAT_PRICE)
    reordered = prices.select(F.lit("x").alias("note"), *reversed(prices.columns))
    reordered.write.save(f"{tmp_path}/prices.{file_format}", file_format, header=True)
    actual = read_table(spark, ENDPOINT_PRICES, f"{tmp_path}/prices.{file_format}")
    assert (actual.dtypes, collect_sorted_rows(actual)) == (
        prices.dtypes,
        collect_sorted_rows(prices),
    )


def test_catalog_table_round_trips_and_rejects_overwrite(spark, frame):
    prices = frame(ENDPOINT_PRICES, FLAT_PRICE)
    write_new_table(prices, "table:list_prices")
    assert collect_sorted_rows(
        read_table(spark, ENDPOINT_PRICES, "table:list_prices")
    ) == collect_sorted_rows(prices)
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        write_new_table(prices, "table:list_prices")


def test_user_costs_accepts_custom_price_table(spark, store_of, tmp_path):
    store_of(gateway_usage=[request("ann")], endpoint_prices=[FLAT_PRICE])
    prices_path = tmp_path / "own.csv"
    prices_path.write_text(
        "endpoint_name,dbu_per_input_token,dbu_per_output_token\nflat,0.5,0\n"
    )
    costs = spend.user_costs(
        spark,
        f"{tmp_path}/tables",
        dollar_rate=Decimal(2),
        price_table=str(prices_path),
    )
    assert collect_sorted_rows(costs, "dollar_cost_1d") == [(100,)]


def test_scratch_space_uses_shared_folder_and_cleans_up_only_its_own_files(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    (tmp_path / "kept").touch()
    assert get_shared_folder(session) == str(tmp_path)
    with scratch_space(session) as scratch:
        assert scratch.keep(session.range(3)).count() == 3
        assert len(list(tmp_path.iterdir())) == 2
    assert [path.name for path in tmp_path.iterdir()] == ["kept"]


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    context = Mock(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="set spark.checkpoint.dir"):
        get_shared_folder(Mock(conf={}, sparkContext=context))
