"""Tests for reader and writer round trips, unusual layouts and error handling. All file contents are synthetic."""

import json

import pytest
from pyarrow import parquet

from tailmark import runtime
from tailmark.plans import holdings, market_data
from tailmark.plans.what_if import stress_impact
from tailmark.sources.entities import load_entity
from tailmark.sources.files import (
    TWIN_FORMATS,
    is_complete,
    read_table_or_empty,
    write_table,
    write_twins,
)
from tailmark.sources.price_matrix import read_price_matrix
from tailmark.sources.tables import read_table
from tests.awkward_tables import EDGE_CASE_STRINGS, write_rows
from tests.comparison import assert_same_rows
from tests.rows import create_df, collect_as_dict, collect_sorted_rows, write_files


@pytest.mark.parametrize("fmt", ["csv", "parquet", "json"])
def test_text_and_numbers_round_trip_exactly(spark, tmp_path, fmt):
    texts = [*filter(None, EDGE_CASE_STRINGS), "a\r\nb", "a\rb", '"', " ", None]
    df = create_df(
        spark,
        "text string, number double",
        [*((text, 1 / 3e-20) for text in texts), (None, None)],
    )
    write_table(df, f"{tmp_path}/table", fmt)
    assert_same_rows(
        read_table_or_empty(spark, f"{tmp_path}/table", df.schema, fmt), df
    )


def test_non_table_directory_is_not_overwritten(spark, tmp_path):
    write_files(tmp_path, {"notes.txt": "keep me"})
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_rerun_overwrites_only_matching_partitions(spark, tmp_path):
    schema = "n bigint, key string"
    keys = list(filter(None, EDGE_CASE_STRINGS))
    root = f"{tmp_path}/with space"
    write_twins(
        create_df(
            spark, schema, [(n, key) for key in [*keys, "kept"] for n in range(5)]
        ),
        root,
        ["key"],
    )
    write_twins(
        create_df(spark, schema, [(9, key) for key in [*keys, "new"]]), root, ["key"]
    )
    expected = create_df(
        spark,
        schema,
        [*((n, "kept") for n in range(5)), *((9, key) for key in [*keys, "new"])],
    )
    for fmt in TWIN_FORMATS:
        assert_same_rows(
            read_table_or_empty(spark, f"{root}/{fmt}", schema, fmt), expected
        )
    [parquet_file] = tmp_path.glob("*/parquet/key=kept/*.parquet")
    assert (
        parquet.read_metadata(parquet_file).row_group(0).column(0).compression
        == "SNAPPY"
    )


def test_large_partition_is_written_by_multiple_tasks(spark, tmp_path, session_options):
    df = spark.range(0, 40_000, 1, 8).selectExpr("id", "'hot' AS key")
    with session_options({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"}):
        write_table(df, str(tmp_path), partition_by=["key"])
    assert len(list(tmp_path.glob("key=hot/*.parquet"))) > 1
    assert_same_rows(read_table_or_empty(spark, str(tmp_path), df.schema), df)


def test_export_writes_editable_files_in_parallel_and_splits_large_partitions(
    spark, tmp_path, session_options
):
    small_df = spark.range(0, 64, 1, 8).selectExpr("id", "string(id) AS key")
    write_twins(small_df, f"{tmp_path}/small", ["key"])
    assert (
        len({file.name.split("-")[1] for file in tmp_path.glob("small/csv/*/part-*")})
        > 3
    )
    assert not list(tmp_path.rglob("*.crc"))
    [edited_file] = tmp_path.glob("small/csv/key=7/part-*")
    edited_file.write_text("id\n700\n")
    assert (
        collect_as_dict(
            read_table_or_empty(spark, f"{tmp_path}/small/csv", small_df.schema, "csv"),
            "key",
            "id",
        )["7"]
        == 700
    )

    with session_options({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"}):
        write_twins(
            spark.range(0, 40_000, 1, 8).selectExpr("id", "'hot' AS key"),
            f"{tmp_path}/large",
            ["key"],
        )
    assert len(list(tmp_path.glob("large/parquet/key=hot/part-*"))) > 1


def test_is_complete_detects_failed_write(spark, tmp_path):
    df = spark.range(40).selectExpr("id", "string(id % 4) AS key")
    path = f"{tmp_path}/table"
    write_table(df, path, partition_by=["key"])
    assert is_complete(spark, path)
    with pytest.raises(Exception, match="too long|Mkdirs failed"):
        write_table(df.replace("3", "x" * 300), path, partition_by=["key"], whole=True)
    assert not is_complete(spark, path) and not list(tmp_path.glob("table/key=*"))


def test_portfolio_names_are_written_and_rerun_removes_stale_partitions(
    spark, tmp_path
):
    write_rows(
        tmp_path,
        "holdings",
        [(cik, "2025Q3", str(cik), "A", "", 1.0) for cik in (1, 2, 3)],
    )
    max_length_name = "n" * 245
    overlong_name = "/" * 82
    for name in ("Old", "New"):
        write_rows(
            tmp_path,
            "portfolios",
            [("1", name), ("2", max_length_name), ("3", overlong_name)],
        )
        result_df = holdings.write_named_portfolios(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
    assert collect_sorted_rows(result_df.select("cik", "port_name")) == [
        ("1", "New"),
        ("2", max_length_name),
        ("3", overlong_name),
    ]
    [renamed_row] = spark.read.parquet(f"{tmp_path}/out/renamed_portfolios").collect()
    stored_df = spark.read.parquet(f"{tmp_path}/out/portfolios").select(
        "cik", "port_name"
    )
    assert collect_sorted_rows(stored_df) == [
        ("1", "New"),
        ("2", max_length_name),
        ("3", renamed_row.port_name),
    ]


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_entity_loading_renames_columns_filters_and_validates(spark, tmp_path, fmt):
    instruments_df = create_df(
        spark,
        "etf string, `Security Name` string, Symbol string",
        [("N", "", "NA"), ("Y", "Fund", "F"), (None, "x", "X")],
    )
    write_table(instruments_df, f"{tmp_path}/instruments", fmt)
    write_table(
        create_df(spark, "cik string, companyName string", [("007", "Seven ")] * 2),
        f"{tmp_path}/portfolios",
        fmt,
    )
    entities_df = market_data.load_entities(
        spark,
        f"{tmp_path}/instruments",
        f"{tmp_path}/portfolios",
        fmt,
        fmt,
        {"etf": "N"},
    )
    assert collect_sorted_rows(entities_df) == [
        ("instrument", "NA", None),
        *[("portfolio", "007", "Seven ")] * 2,
    ]
    with pytest.raises(ValueError, match="lacks required columns: ticker, weight"):
        load_entity(spark, "position", fmt, f"{tmp_path}/portfolios")
    with pytest.raises(ValueError, match="Unknown entity"):
        load_entity(spark, "bond", fmt, f"{tmp_path}/portfolios")


def test_symbol_universe_keeps_all_rows_from_both_directories(spark, tmp_path):
    files = {
        "main.txt": 'Symbol|Security Name|ETF\nNA|The "A", Inc. |N\nFooter||\n',
        "other.txt": "Security Name|ACT Symbol\nB|NA\n",
    }
    root = write_files(tmp_path, files)
    symbols_df = market_data.symbol_universe(
        spark, f"{root}/main.txt", f"{root}/other.txt", f"{root}/out"
    )
    assert collect_sorted_rows(symbols_df) == [
        ("main", "Footer", None),
        ("main", "NA", 'The "A", Inc. '),
        ("other", "NA", "B"),
    ]
    assert spark.read.csv(f"{root}/out/main_directory", header=True).columns == [
        "Symbol",
        "Security Name",
        "ETF",
    ]


def test_factor_returns_are_stored_as_fractions(spark, tmp_path):
    root = write_files(
        tmp_path,
        {
            "in/f.csv": "date,series_id,RF,CMA,RMW,HML,SMB,Mkt-RF\n"
            + "20250102,1,1,NaN,,-3,2,50\n" * 2
        },
    )
    returns_df = market_data.import_factor_returns(spark, f"{root}/in", root)
    assert returns_df.count() == 5
    assert collect_as_dict(returns_df, "factor", "ret") == {
        "Mkt-RF": 0.5,
        "SMB": 0.02,
        "HML": -0.03,
        "RMW": None,
        "CMA": None,
    }
    [csv_file] = tmp_path.glob("factor_returns/*.csv")
    assert (
        csv_file.read_text()
        == "series_id,date,Mkt-RF,SMB,HML,RMW,CMA,RF\n1,2025-01-02,0.5,0.02,-0.03,,,0.01\n"
    )


def test_stress_results_are_exported_per_portfolio(spark, awkward, tmp_path):
    losses = {
        (row.cik, row.scenario): row.loss
        for row in stress_impact(spark, awkward, str(tmp_path)).collect()
    }
    records = [
        json.loads(line)
        for file in tmp_path.glob("stress_results/*.json")
        for line in file.read_text().splitlines()
    ]
    exported = {
        (record["cik"], case["scenario"]): case["loss"]
        for record in records
        for case in record["scenarios"]
    }
    assert exported == losses


def test_read_table_rejects_missing_required_columns(spark, tmp_path):
    write_table(
        create_df(spark, "ticker string", [("A",)]), f"{tmp_path}/market_caps.parquet"
    )
    with pytest.raises(ValueError, match="market_caps lacks required columns: mkt_cap"):
        read_table(spark, str(tmp_path), "market_caps")


def test_output_dir_defaults_to_shared_checkpoint_dir(spark):
    assert runtime.resolve_output_dir(spark).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime._get_local_temp_dir("yarn")


def test_collect_distinct_values_raises_above_limit(spark):
    with pytest.raises(ValueError, match="more than 5"):
        runtime.collect_distinct_values(spark.range(6), "id", at_most=5)
