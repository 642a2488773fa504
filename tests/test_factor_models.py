"""Tests for factor risk, rolling exposures, regressions and trades against hand-computed and NumPy results."""

import datetime

import numpy as np
import pytest
from pytest import approx

from tailmark.operators import exposures
from tailmark.operators.regression import fit_least_squares
from tailmark.plans import style_factors
from tests.rows import bars, create_df, collect_as_dict

COVARIANCE_SCHEMA = "factor_i string, factor_j string, covariance double"


def test_least_squares_on_regular_and_degenerate_groups(spark):
    rng = np.random.default_rng(3)
    groups = {
        name: rng.normal(size=(n, 4))
        for name, n in {"plain": 40, "exact": 4, "short": 3}.items()
    }
    groups["shifted"] = groups["plain"] + [1e4, 0, 0, 0]
    groups["constant"] = groups["plain"] * [0, 1, 1, 1] + [0.1, 0, 0, 0]
    groups["collinear"] = groups["plain"][:, [1, 1, 2, 3]] * [3, 1, 1, 1]
    rows = [(name, *row) for name, matrix in groups.items() for row in matrix] + [
        ("plain", 1.0, None, 1.0, 1.0)
    ]
    df = create_df(
        spark, "name string, a double, b double, c double, y double", rows
    ).repartition(3)
    fits = collect_as_dict(
        fit_least_squares(df, ["name"], "y", ["a", "b", "c"], 4),
        "name",
        "intercept",
        "slopes",
        "squared_errors",
    )

    assert fits.keys() == groups.keys() - {"short"}
    assert fits["shifted"][1] == approx(fits["plain"][1])
    for name, (intercept, slopes, squared_errors) in fits.items():
        x = np.column_stack([np.ones(len(groups[name])), groups[name][:, :3]])
        y = groups[name][:, 3]
        expected_fit = x @ np.linalg.lstsq(x, y)[0]
        assert x @ [intercept, *slopes] == approx(expected_fit, abs=1e-9)
        assert squared_errors == approx(((y - expected_fit) ** 2).sum(), abs=1e-9)


def test_exposure_warmup_periods_and_constant_returns(spark):
    market_prices = np.exp(np.random.default_rng(5).normal(0, 0.01, 280).cumsum())
    grid = exposures.build_return_grid(
        bars(
            spark,
            M=market_prices,
            twice=market_prices**2,
            steady=1.01 ** np.arange(280),
        )
    )
    statistics = exposures.volatility(), exposures.beta()
    exposures_pdf = exposures.with_rolling_statistics(
        exposures.with_market_return(grid, "M"), *statistics
    ).toPandas()
    leveraged_pdf, constant_return_pdf = (
        exposures_pdf[exposures_pdf.ticker == ticker]
        .set_index("date_index")
        .sort_index()
        for ticker in ("twice", "steady")
    )
    assert [
        leveraged_pdf[column].first_valid_index()
        for column in ("vol60", "beta", "mom12m")
    ] == [60, 253, 273]
    assert leveraged_pdf.beta.dropna().to_numpy() == approx(2)
    assert set(constant_return_pdf.vol60.dropna()) == {0.0}

    constant_market_df = exposures.with_rolling_statistics(
        exposures.with_market_return(grid, "steady"), exposures.beta()
    )
    assert tuple(
        constant_market_df.selectExpr("count(n_obs)", "count(beta)").first()
    ) == (2 * 27, 0)


def test_style_factor_model_writes_all_outputs(spark, awkward, tmp_path):
    n_dates = (
        style_factors.build_style_factor_model(spark, awkward, str(tmp_path))
        .first()
        .n_dates
    )
    [covariance_file] = tmp_path.glob("covariance/*.csv")
    expected_header = ["factor", "SIZE", "MOM12M", "VOL60", "BETA"]
    rows = [line.split(",") for line in covariance_file.read_text().splitlines()]
    assert rows[0] == expected_header == [row[0] for row in rows]
    assert [
        len(list(tmp_path.glob(f"exposures/{fmt}/trade_date=*")))
        for fmt in ("csv", "parquet")
    ] == [n_dates] * 2
    assert spark.read.parquet(f"{tmp_path}/factor_returns").count() == 4 * n_dates
    residuals_pdf = spark.read.parquet(f"{tmp_path}/residuals").toPandas()
    assert residuals_pdf.groupby("trade_date").residual.sum().to_numpy() == approx(
        0, abs=1e-12
    )
    assert (
        spark.read.parquet(f"{tmp_path}/specific_volatility").count()
        == residuals_pdf.ticker.nunique()
    )
