"""Tests for the shuffle cost of upserting bars into the close price store."""

from pyspark.sql import DataFrameWriter

from tailmark.sources.close_store import CloseStore
from tests.rows import bars


def test_upsert_shuffles_bars_once(spark, tmp_path, monkeypatch):
    original_save, plans = DataFrameWriter.save, []

    def save_spy(writer, *args, **options):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_save(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "save", save_spy)
    closes = [float(day) for day in range(1, 71)]
    store = CloseStore(spark, str(tmp_path))
    store.upsert(bars(spark, A=closes, B=closes).localCheckpoint())
    assert [
        row.close_price
        for row in store.read().orderBy("ticker", "trade_date").collect()
    ] == closes * 2
    assert [plan.count("Exchange") for plan in plans] == [0, 1]
