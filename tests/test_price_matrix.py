"""Tests for writing and reading the wide price matrix. All prices are synthetic."""

import gzip

import pandas as pd
import pytest
from pyarrow import parquet
from pyspark.sql import functions as F

from tailmark.operators.prices import price_history
from tailmark.sources import price_matrix
from tailmark.sources.files import TWIN_FORMATS
from tailmark.sources.price_matrix import read_price_matrix, write_price_matrix
from tests.rows import bars, list_data_files, day, collect_sorted_rows, write_files
from tests.stops import stopped_before_writing


def test_ticker_columns_are_split_into_blocks_on_remote_path(
    spark, tmp_path, remote, monkeypatch
):
    monkeypatch.setattr(price_matrix, "BLOCK_TICKERS", 3)
    closes = {
        ticker: [n, None, n + 0.5]
        for n, ticker in enumerate(["a", "A", "date", "", "B.B", "^M", "`", "block"])
    }
    write_price_matrix(price_history(bars(spark, **closes)), f"{remote}/m")
    expected_rows = [
        (day(t), ticker, close)
        for ticker, series in closes.items()
        for t, close in enumerate(series)
    ]
    assert sorted(read_price_matrix(spark, f"{remote}/m").collect()) == sorted(
        expected_rows
    )

    blocks = [
        parquet.ParquetFile(file) for file in tmp_path.glob("m/block=*/*.parquet")
    ]
    assert len(blocks) > 1 and sorted(
        name for block in blocks for name in block.schema.names[1:]
    ) == sorted(closes)
    for block in blocks:
        assert (
            block.schema.names[0].lower() == "date"
            and block.metadata.row_group(0).column(0).compression == "SNAPPY"
        )
        assert block.read()[0].to_pylist() == ["20250101", "20250102", "20250103"]


@pytest.mark.parametrize("fmt", TWIN_FORMATS)
def test_ticker_filter_prunes_blocks_and_missing_block_raises(
    spark, tmp_path, monkeypatch, fmt
):
    monkeypatch.setattr(price_matrix, "BLOCK_TICKERS", 3)
    closes = {
        ticker: [n / 3, None]
        for n, ticker in enumerate(["a", "A", "date", "", "B,B", '"', " M", "block"])
    }
    write_price_matrix(price_history(bars(spark, **closes)), str(tmp_path), fmt=fmt)
    expected_rows = [
        (day(t), ticker, close)
        for ticker, series in closes.items()
        for t, close in enumerate(series)
    ]
    assert sorted(read_price_matrix(spark, str(tmp_path), fmt).collect()) == sorted(
        expected_rows
    )

    missing_entry, *_, intact_entry = (
        spark.read.parquet(f"{tmp_path}/_tickers").orderBy(F.size("tickers")).collect()
    )
    [block_file] = list_data_files(tmp_path / f"block={missing_entry.block}")
    block_file.write_text("")
    filtered_df = read_price_matrix(
        spark, str(tmp_path), fmt, [*intact_entry.tickers[:2], "unlisted"]
    )
    assert sorted(filtered_df.collect()) == sorted(
        row for row in expected_rows if row[1] in intact_entry.tickers[:2]
    )
    assert read_price_matrix(spark, str(tmp_path), fmt, []).collect() == []
    with pytest.raises(FileNotFoundError, match=f"block {missing_entry.block}"):
        read_price_matrix(spark, str(tmp_path), fmt)
    with pytest.raises(ValueError, match="it is empty"):
        read_price_matrix(spark, str(block_file), fmt)


def test_rerun_overwrites_matrix_and_incomplete_write_is_rejected(
    spark, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(price_matrix, "BLOCK_TICKERS", 2)
        write_price_matrix(
            price_history(bars(spark, **dict.fromkeys("ABCDEFGHIJ", [1, 2]))),
            str(tmp_path),
        )
    with stopped_before_writing(price_matrix, "_tickers"):
        write_price_matrix(price_history(bars(spark, Y=[3])), str(tmp_path))
    with pytest.raises(ValueError, match="did not finish"):
        read_price_matrix(spark, str(tmp_path))
    write_price_matrix(price_history(bars(spark, Z=[3])), str(tmp_path), date_last=True)
    assert collect_sorted_rows(read_price_matrix(spark, str(tmp_path))) == [
        (day(0), "Z", 3)
    ]
    assert spark.read.parquet(str(tmp_path), mergeSchema=True).columns == [
        "Z",
        "date",
        "block",
    ]


def test_empty_input_writes_empty_matrix_and_missing_files_raise(spark, tmp_path):
    for fmt in TWIN_FORMATS:
        with pytest.raises(FileNotFoundError):
            read_price_matrix(spark, str(tmp_path), fmt)
    write_price_matrix(price_history(bars(spark)), str(tmp_path))
    assert read_price_matrix(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("fmt", TWIN_FORMATS)
def test_large_pandas_file_is_split_across_partitions(
    spark, tmp_path, remote, small_splits, monkeypatch, fmt
):
    monkeypatch.setattr(price_matrix, "BLOCK_TICKERS", 8)
    expected_rows = [
        (day(t), f"T{n}", 1000.0 * n + t) for t in range(150) for n in range(15)
    ]
    matrix = (
        pd.DataFrame(expected_rows, columns=["Date", "ticker", "price"])
        .set_index(["Date", "ticker"])
        .price.unstack()
    )
    matrix.index = pd.to_datetime(matrix.index)
    path = tmp_path / f"é 100% [1].{fmt}"
    matrix.to_csv(path) if fmt == "csv" else matrix.to_parquet(path, row_group_size=50)
    loaded_df = read_price_matrix(spark, remote, fmt).selectExpr(
        "*", "spark_partition_id()"
    )
    path.write_text("Read once, the file is not needed again.")
    rows = loaded_df.collect()
    assert (
        sorted(row[:3] for row in rows) == sorted(expected_rows)
        and len({row[3] for row in rows}) > 3
    )


def test_reads_csv_files_with_different_ticker_columns(spark, tmp_path):
    files = {
        "first.csv": 'DATE,"a,""b""","two\nlines"\r\n2025-01-01 16:00:00,1,inf\r\n20250102,"2"\r\n',
        "deep/last.csv.gz": gzip.compress(b"A,date\nNA,20250101\n"),
    }
    assert collect_sorted_rows(
        read_price_matrix(spark, write_files(tmp_path, files), "csv")
    ) == [
        (day(0), "A", None),
        (day(0), 'a,"b"', 1),
        (day(0), "two\nlines", None),
        (day(1), 'a,"b"', 2),
        (day(1), "two\nlines", None),
    ]


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("day,A\n20250101,1\n", "named date"),
        ("date,A\n20250101,1,2\n", "more cells"),
        ("date,A\nsoon,1\n", "soon"),
    ],
)
def test_malformed_matrix_file_raises(spark, tmp_path, content, complaint):
    with pytest.raises(Exception, match=complaint):
        read_price_matrix(
            spark, f"{write_files(tmp_path, {'m.csv': content})}/m.csv", "csv"
        ).collect()
