"""Tests for loading positions from files with different layouts. All file contents are synthetic."""

import csv
import gzip
import io
import random

import pyarrow as pa
import pytest
from pyarrow import parquet

from tailmark.plans import holdings
from tailmark.sources.files import write_table
from tests.rows import collect_sorted_rows, write_files


def make_partition_files(**contents: str | bytes) -> dict:
    """Map one partition file path per filer to its content. Argument names have the form ``<cik>_<extension>``."""
    paths = (
        "quarter=2025Q3/cik={}/h.{}".format(*name.replace("_", ".").split(".", 1))
        for name in contents
    )
    return dict(zip(paths, contents.values()))


def collect_skip_reasons(load_result) -> dict:
    return {
        row.file.split("/")[-2].removeprefix("cik="): row.reason
        for row in load_result.skipped.collect()
    }


@pytest.fixture
def tree(tmp_path) -> str:
    # The last four files are intentionally malformed.
    files = {
        "quarter=2025Q3/cik=007/holdings.csv": 'ticker,shares,price,value,weight\n"A, ",1,2,2,0.5\n,3,4,12,0.5\n',
        "quarter=2025Q3/cik=8/holdings.csv": '\N{BYTE ORDER MARK},"note, long",weight,ticker\r\n0,x,1.0,ticker\r\n',
        "quarter=2025Q3/summary_0.csv": "ticker,weight\nSUMMARY,1\n",
        "quarter=2025Q33/cik=8/holdings.csv": "ticker,weight\nOTHER,1\n",
        "quarter=2025Q3/cik=9/holdings.csv": "ticker,shares\nB,1\n",
        "quarter=2025Q3/cik=10/holdings.csv": bytes(range(256)),
        "quarter=2025Q3/cik=11/holdings.csv.gz": b"not compressed at all",
        "quarter=2025Q33/cik=12/holdings.csv.gz": b"would be reported if it were opened",
    }
    return write_files(tmp_path / "tree", files)


def test_load_positions_maps_columns_by_header(spark, tree, tmp_path):
    positions_df = holdings.load_positions(
        spark, tree, {"quarter": "2025Q3"}, output=f"{tmp_path}/out"
    )
    assert collect_sorted_rows(positions_df) == [
        ("2025Q3", "007", "A, ", 1, 2, 0.5),
        ("2025Q3", "007", None, 3, 4, 0.5),
        ("2025Q3", "8", "ticker", None, None, 1.0),
    ]
    skipped_files = spark.read.parquet(f"{tmp_path}/out/skipped_files").collect()
    assert sorted(row.file.split("/")[-2] for row in skipped_files) == [
        "cik=10",
        "cik=11",
        "cik=9",
    ]
