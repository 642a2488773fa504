"""Tests that holdings cleaning is incremental and leaves other files untouched. All file contents are synthetic."""

import shutil

import pytest
from pyarrow import parquet

from tailmark.plans.holdings import (
    clean_holdings,
    clean_stored_quarter,
    load_positions,
    refresh_cleaned_holdings,
)
from tests.awkward_tables import write_rows
from tests.rows import list_data_files, collect_as_dict, write_files

RAW_CSV = 'ticker,value,nameOfIssuer,shrsOrPrnAmt\n"Z, ",30,"two\nlines",{\'sshPrnamt\': 3}\nA,10\n,\n'
LEGACY_CSV = ",ticker,value,weeight,shares,price\n0,B,5,0.5,1,5\n1,A,5,0.25\n"
CLEAN_CSV_HEADER = "ticker,shares,price,value,weight\n"


def test_rerun_repairs_corrupt_files_and_reports_outcomes(spark, tmp_path):
    def refresh(**values: float) -> dict:
        rows = [
            (len(cik), "2025Q3", cik, "A", "", value, "{'sshPrnamt': 2}")
            for cik, value in values.items()
        ]
        write_rows(tmp_path, "holdings", rows)
        return collect_as_dict(
            refresh_cleaned_holdings(spark, str(tmp_path), f"{tmp_path}/out"),
            "cik",
            "outcome",
        )

    assert set(refresh(cut=1.0, same=2.0, twice=3.0, amended=4.0).values()) == {"added"}
    [truncated_file] = list_data_files(
        tmp_path / "out/cleaned/csv/quarter=2025Q3/cik=cut"
    )
    [duplicated_file] = list_data_files(
        tmp_path / "out/cleaned/parquet/quarter=2025Q3/cik=twice"
    )
    original_text = truncated_file.read_text()
    truncated_file.write_text(original_text[:-3])
    shutil.copy(duplicated_file, duplicated_file.with_name("part-copy.parquet"))

    # A run whose input excludes the corrupt partitions must not record them as valid.
    assert refresh(same=2.0, amended=5.0) == {"same": "unchanged", "amended": "changed"}
    assert refresh(cut=1.0, twice=3.0, amended=5.0) == {
        "cut": "repaired",
        "twice": "repaired",
        "amended": "unchanged",
    }
    assert [file.read_text() for file in list_data_files(truncated_file.parent)] == [
        original_text
    ] and len(list_data_files(duplicated_file.parent)) == 1


@pytest.mark.parametrize("twins", [None, "twins"])
def test_cleans_single_quarter_in_place(spark, tmp_path, remote, twins):
    untouched_files = {
        "quarter=2025Q2/cik=raw/h.csv": RAW_CSV,
        "quarter=2025Q2/cik=legacy/h.csv": LEGACY_CSV,
        "quarter=2025Q3/summary.csv": "cik\n1\n",
        "quarter=2025Q3/cik=annotated/h.csv": LEGACY_CSV,
        "quarter=2025Q3/cik=annotated/notes.txt": "keep me",
        "quarter=2025Q3/cik=flagged/h.csv": LEGACY_CSV,
        "quarter=2025Q3/cik=flagged/on_hold": "",
        "quarter=2025Q3/cik=empty/h.csv": "",
        "quarter=2025Q3/cik=foreign/h.csv": "ticker,rating\nA,buy\n",
    }
    csvs_to_clean = {
        "raw": RAW_CSV,
        "legacy": LEGACY_CSV,
        "clean": f"{CLEAN_CSV_HEADER}C,1,2,2,1\n",
    }
    write_files(
        tmp_path / "store",
        untouched_files
        | {
            f"quarter=2025Q3/cik={cik}/h.csv": text
            for cik, text in csvs_to_clean.items()
        },
    )
    store_root = f"{remote}/store"
    parquet_root = twins and f"{remote}/{twins}"
    outcomes = collect_as_dict(
        clean_stored_quarter(spark, store_root, "2025Q3", parquet_root),
        "cik",
        "outcome",
    )
    skipped_ciks = ["annotated", "flagged", "empty", "foreign"]
    assert outcomes == dict.fromkeys(csvs_to_clean, "cleaned") | dict.fromkeys(
        skipped_ciks, "skipped"
    )
    assert all(
        (tmp_path / "store" / name).read_text() == text
        for name, text in untouched_files.items()
    )

    [csv_file] = tmp_path.glob("store/quarter=2025Q3/cik=raw/[!.]*.csv")
    assert (
        csv_file.read_text()
        == f'{CLEAN_CSV_HEADER}"Z, ",3.0,10.0,30.0,0.75\nA,,,10.0,0.25\n,,,,\n'
    )
    [parquet_file] = tmp_path.glob(
        f"{twins or 'store'}/quarter=2025Q3/cik=legacy/*.snappy.parquet"
    )
    assert [
        tuple(row.values())
        for row in parquet.ParquetFile(parquet_file).read().to_pylist()
    ] == [
        ("B", 1, 5, 5, 0.5),
        ("A", None, None, 5, 0.25),
    ]
    files_before_rerun = set(tmp_path.glob("*/quarter=*/*/*"))
    assert (
        clean_stored_quarter(spark, store_root, "2025Q3", parquet_root)
        .filter("outcome = 'unchanged'")
        .count()
        == 3
    )
    assert set(tmp_path.glob("*/quarter=*/*/*")) == files_before_rerun
