"""SQL equivalents of the style factor jobs."""

from tailmark.conventions import STYLE_FACTORS
from tailmark.plans.shared_sql import (
    STOCK_LOG_RETURNS,
    POSITIONS,
    least_squares_ctes,
    union_over_factors,
)

_COMPLETE_DATE_RETURNS = f"""{STOCK_LOG_RETURNS},
complete AS (
  FROM stock_returns
  WHERE market_ret IS NOT NULL AND trade_date NOT IN (SELECT trade_date FROM log_returns WHERE ret IS NULL))"""


def _build_exposures_cte(source: str, min_obs: int) -> str:
    return f"""{_COMPLETE_DATE_RETURNS},
sizes AS (
  SELECT ticker, ln(max(mkt_cap)) AS size
  FROM market_caps WHERE isfinite(mkt_cap) AND mkt_cap > 0 GROUP BY ticker),
exposed AS (
  SELECT trade_date, ticker, ret, coalesce(size, 0) AS size_exposure, mom12m,
         if(count(ret) OVER recent = 60, sqrt(252) * stddev_samp(ret) OVER recent, NULL) AS vol60,
         (count(ret + market_ret) OVER year_before)::INT AS n_obs,
         date_index >= 253 AND n_obs >= {min_obs} AS has_window,
         if(has_window AND regr_sxx(ret, market_ret) OVER year_before > 1e-24,
            regr_slope(ret, market_ret) OVER year_before, NULL) AS beta
  FROM {source} LEFT JOIN sizes USING (ticker)
  WINDOW recent AS (PARTITION BY ticker ORDER BY trade_date ROWS 59 PRECEDING),
         year_before AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 252 PRECEDING AND 1 PRECEDING))"""


_FULL_HISTORY_EXPOSURES = _build_exposures_cte("stock_returns", 202)

PANEL = f"""{_build_exposures_cte("complete", 252)},
panel AS (
  SELECT trade_date, ticker, ret, size_exposure, mom12m, vol60, beta
  FROM exposed WHERE mom12m + vol60 + beta IS NOT NULL)"""

_SLOPES = "SELECT trade_date, '{name}' AS factor, max(slope_{column}) AS factor_return, count(*) AS n_assets"
_REGRESSION_INPUT = "(FROM panel QUALIFY count(*) OVER (PARTITION BY trade_date) >= 5)"

_MODEL = f"""{PANEL},
{least_squares_ctes(_REGRESSION_INPUT, "trade_date", "ret", list(STYLE_FACTORS))},
slopes AS ({union_over_factors(f"{_SLOPES} FROM fitted GROUP BY trade_date", STYLE_FACTORS)}),
pairs AS (
  SELECT i.factor AS factor_i, j.factor AS factor_j, 252 * covar_samp(i.factor_return, j.factor_return) AS covariance
  FROM slopes i JOIN slopes j USING (trade_date) GROUP BY ALL),
specific AS (
  SELECT ticker, sqrt(252) * stddev_samp(residual) AS specific_vol, count(*) AS n_dates
  FROM fitted GROUP BY ticker)"""

LOG_RETURNS = f"WITH {STOCK_LOG_RETURNS} SELECT ticker, trade_date, ret FROM stock_returns WHERE ret IS NOT NULL"

COMPLETE_DATE_LOG_RETURNS = f"WITH {_COMPLETE_DATE_RETURNS} SELECT trade_date, ticker, ret, market_ret FROM complete"

MOMENTUM = f"WITH {STOCK_LOG_RETURNS} SELECT ticker, trade_date, mom12m FROM stock_returns WHERE mom12m IS NOT NULL"

REALIZED_VOLATILITY = f"WITH {_FULL_HISTORY_EXPOSURES} SELECT ticker, trade_date, vol60 FROM exposed WHERE vol60 IS NOT NULL"

ROLLING_BETA = f"WITH {_FULL_HISTORY_EXPOSURES} SELECT ticker, trade_date, beta, n_obs FROM exposed WHERE has_window"

STACK_EXPOSURES = f"WITH {_FULL_HISTORY_EXPOSURES} SELECT trade_date, ticker, size_exposure, mom12m, vol60, beta FROM exposed"

EXPOSURE_PANEL = f"WITH {PANEL} SELECT * FROM panel"

STYLE_FACTOR_RETURNS = f"WITH {_MODEL} SELECT * FROM slopes"

STYLE_RESIDUALS = f"WITH {_MODEL} SELECT trade_date, ticker, ret - residual AS fitted, residual FROM fitted"

SPECIFIC_VOLATILITY = f"WITH {_MODEL} SELECT * FROM specific"

_FACTOR_NAMES = list(STYLE_FACTORS.values())

BUILD_STYLE_FACTOR_MODEL = f"""
WITH {_MODEL}
SELECT factor_i, factor_j, covariance, (SELECT count(DISTINCT trade_date) FROM slopes) AS n_dates
FROM (SELECT factor_i, unnest({_FACTOR_NAMES}) AS factor_j FROM (SELECT unnest({_FACTOR_NAMES}) AS factor_i))
LEFT JOIN pairs USING (factor_i, factor_j)"""

_PORTFOLIO_EXPOSURE = "SELECT cik, '{name}' AS factor, sum(weight * {column}) AS exposure FROM covered GROUP BY cik"

STYLE_PORTFOLIO_RISK = f"""
WITH {_MODEL}, {POSITIONS},
covered AS (
  FROM positions JOIN panel USING (ticker) LEFT JOIN specific USING (ticker)
  WHERE trade_date = (SELECT max(trade_date) FROM panel)),
exposures AS ({union_over_factors(_PORTFOLIO_EXPOSURE, STYLE_FACTORS)}),
common AS (
  SELECT cik, sum(i.exposure * covariance * j.exposure) AS shared FROM exposures i JOIN exposures j USING (cik)
  JOIN pairs ON i.factor = factor_i AND j.factor = factor_j GROUP BY cik),
own AS (SELECT cik, count(*) AS n, sum((weight * specific_vol) ** 2) AS alone FROM covered GROUP BY cik)
SELECT cik, coalesce(n, 0) AS n_covered, coalesce(shared, 0) AS factor_variance,
       coalesce(alone, 0) AS specific_variance,
       sqrt(factor_variance + specific_variance) AS total_std
FROM filers LEFT JOIN common USING (cik) LEFT JOIN own USING (cik)"""
