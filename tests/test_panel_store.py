"""Check that incremental exposure panel refreshes process only changes and match a full rebuild. Prices are synthetic."""

import numpy as np

from tailmark.operators.exposures import build_regression_panel
from tailmark.plans import style_factors, style_factors_sql
from tailmark.sources import files, panel_store
from tailmark.sources.files import create_reader, write_table
from tailmark.sources.tables import read_tables
from tests.comparison import assert_same_rows, run_sql
from tests.rows import bars as bars_of
from tests.rows import list_data_files, day, create_df
from tests.stops import stopped_before_writing

PANEL_SCHEMA = "trade_date date, ticker string, ret double, size_exposure double, mom12m double, vol60 double, beta double"


def test_refresh_inserts_updates_and_deletes_date_partitions(spark, tmp_path):
    def make_panel(returns: dict):
        return create_df(
            spark,
            PANEL_SCHEMA,
            [
                (day(t), ticker, ret, 1, 1, 1, 1)
                for t, ret in returns.items()
                for ticker in "AB"
            ],
        )

    store = panel_store.PanelStore(spark, str(tmp_path))
    latest_df = make_panel({1: 0.1, 2: 0.25, 4: 0.4})
    store.write(make_panel({1: 0.1, 2: 0.2, 3: 0.3}))
    unchanged_files = list_data_files(tmp_path / f"parquet/trade_date={day(1)}")
    assert store.refresh(make_panel({1: 0.1, 2: 0.25, 3: 0.3, 4: 0.4})) == (
        [day(4)],
        [day(2)],
        [],
    )
    assert list_data_files(tmp_path / f"parquet/trade_date={day(1)}") == unchanged_files
    files_before = list_data_files(tmp_path)
    assert store.refresh(latest_df) == ([], [], [day(3)])
    assert {file.parent.name for file in files_before ^ list_data_files(tmp_path)} == {
        f"trade_date={day(3)}"
    }
    assert store.refresh(latest_df) == ([], [], [])
    with stopped_before_writing(files, "parquet"):
        store.refresh(make_panel({1: 0.1, 2: 0.9, 4: 0.4, 5: 0.5}))
    assert store.refresh(latest_df) == ([], [day(2)], [day(5)])
    for fmt in ("csv", "parquet"):
        assert_same_rows(
            create_reader(spark, fmt)
            .schema(PANEL_SCHEMA)
            .load(f"{tmp_path}/{fmt}")
            .select(latest_df.columns),
            latest_df,
        )


def test_incremental_refresh_matches_full_rebuild(spark, awkward, tmp_path):
    bars_df, market_caps_df = read_tables(spark, awkward, "daily_bars", "market_caps")
    write_table(
        bars_df.filter("loaded_at < TIMESTAMP_NTZ '2025-09-20'"),
        f"{tmp_path}/early/daily_bars.parquet",
    )
    write_table(market_caps_df, f"{tmp_path}/early/market_caps.parquet")
    initial_df = style_factors.exposure_panel(
        spark, f"{tmp_path}/early", f"{tmp_path}/out"
    )
    initial_keys = {row[:2] for row in initial_df.collect()}
    refreshed_df = style_factors.refresh_exposure_panel(
        spark, awkward, f"{tmp_path}/out"
    )
    assert_same_rows(
        refreshed_df.drop("is_new"), run_sql(style_factors_sql.EXPOSURE_PANEL, awkward)
    )
    is_new_by_key = {row[:2]: row.is_new for row in refreshed_df.collect()}
    assert is_new_by_key == {key: key not in initial_keys for key in is_new_by_key}
    assert initial_keys - is_new_by_key.keys() and initial_keys & is_new_by_key.keys()

    written_files = list_data_files(tmp_path / "out")
    assert (
        style_factors.refresh_exposure_panel(spark, awkward, f"{tmp_path}/out")
        .filter("is_new")
        .isEmpty()
    )
    assert list_data_files(tmp_path / "out") == written_files


def test_recomputes_only_windows_with_changed_closes(spark, tmp_path):
    random_walks = np.exp(
        np.random.default_rng(0).normal(0, 0.01, (3, 901)).cumsum(axis=1)
    )
    bars_df = bars_of(spark, **dict(zip(["A", "B", "^MKT"], random_walks.tolist())))
    market_caps_df = create_df(spark, "ticker string, mkt_cap double", [("A", 9.0)])
    store = panel_store.PanelStore(spark, str(tmp_path))
    initial_windows = store.windows(
        bars_df.filter(bars_df.trade_date < day(900)), market_caps_df
    )
    store.update(initial_windows.versions, initial_windows.panel)

    correction = ("A", day(30), 2.0)
    duplicate = ("A", day(500), random_walks[0, 500])
    retraction = ("B", day(898), None)
    updates_df = create_df(
        spark,
        bars_df.schema.toDDL(),
        [(9001, *correction), (9002, *duplicate), (9003, *retraction)],
    )
    windows = store.windows(bars_df.union(updates_df), market_caps_df)
    changes = store.update(windows.versions, windows.panel)
    assert changes == (
        [day(900)],
        [day(t) for t in [*range(273, 284), 303]],
        [day(898), day(899)],
    )
    assert windows.first_needed[day(900)] == day(900 - 273)
    assert_same_rows(
        store.read(),
        build_regression_panel(bars_df.union(updates_df), market_caps_df),
        tolerance=1e-10,
    )
