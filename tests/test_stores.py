"""Check that stored tables reach the same state after batched loads, reruns and interrupted writes."""

import shutil

import pytest
from pyspark.sql import functions as F

from tailmark.operators.filings import as_stored_lines
from tailmark.operators.holdings import share_positions
from tailmark.plans import filings, market_data, shared_sql
from tailmark.sources import close_store, files, ledger
from tailmark.sources.files import read_table_or_empty, create_reader, write_table
from tailmark.sources.tables import read_table
from tests.comparison import assert_same_rows, run_sql
from tests.rows import list_data_files, create_df, collect_sorted_rows
from tests.stops import stopped_before_writing


def test_company_list_resumes_from_batch(spark, awkward, tmp_path):
    filings.filing_company_list(spark, awkward, str(tmp_path), batch_size=20)
    batch_dirs = [
        tmp_path / f"summaries/csv/quarter=2025Q3/batch_no={batch_no}"
        for batch_no in (0, 1)
    ]
    files_before = [list_data_files(batch_dir) for batch_dir in batch_dirs]
    companies_df = filings.filing_company_list(
        spark, awkward, str(tmp_path), batch_size=20, from_batch=1
    )
    assert [
        list_data_files(batch_dir) == batch_files
        for batch_dir, batch_files in zip(batch_dirs, files_before)
    ] == [True, False]
    assert [
        int(row.seq_no)
        for row in create_reader(spark, "csv").load(str(batch_dirs[1])).collect()
    ] == list(range(20, 40))
    expected_df = companies_df.withColumnRenamed("qtr", "quarter")
    for table in ("summaries", "company_list"):
        assert_same_rows(
            read_table_or_empty(
                spark, f"{tmp_path}/{table}/parquet", expected_df.schema
            ),
            expected_df,
        )


def test_ledger_compaction_recovers_from_interrupted_write(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ledger, "MAX_APPENDS", 2)

    def append_record(n: int):
        received_ledger = ledger.Ledger.open(spark, f"{tmp_path}/received", "part")
        return received_ledger.record(create_df(spark, "n int, part int", [(n, 0)]))

    append_record(1), append_record(1)
    with stopped_before_writing(ledger, "received", after=1):
        append_record(2)
    assert collect_sorted_rows(append_record(3)) == [(1, 0), (2, 0), (3, 0)]
    assert (
        append_record(4).count() == 4
        and len(list_data_files(tmp_path / "received")) == 1
    )


def test_close_store_upsert_handles_out_of_order_batches(spark, awkward, tmp_path):
    bars_df = read_table(spark, awkward, "daily_bars")
    store = close_store.CloseStore(spark, str(tmp_path))
    is_later_batch = F.expr("loaded_at >= TIMESTAMP_NTZ '2025-09-01'")
    store.upsert(bars_df.filter(is_later_batch))
    with stopped_before_writing(close_store, "closes"):
        store.upsert(bars_df.filter(~is_later_batch))
    store.upsert(bars_df.filter(~is_later_batch))
    expected_query = f"WITH {shared_sql.PRICES} SELECT ticker, trade_date, close_price, bar_id FROM closes"
    assert_same_rows(store.read(), run_sql(expected_query, awkward))


def test_import_close_series_filters_by_ticker_and_date_range(spark, awkward):
    closes_df = market_data.import_close_series(
        spark, awkward, None, "2025-03-03", "2025-03-05", tickers=["BRK.B"]
    )
    assert sorted(row[:2] for row in closes_df.collect()) == [
        ("BRK.B", "20250303"),
        ("BRK.B", "20250304"),
    ]
