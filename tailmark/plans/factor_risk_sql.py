"""SQL equivalents of the five-factor jobs."""

from tailmark.conventions import FIVE_FACTORS
from tailmark.plans.shared_sql import (
    COMPLETE_ROWS,
    FACTOR_VALUES,
    STOCK_LOG_RETURNS,
    POSITIONS,
    RISK,
    repeat_template,
    finite_or_null,
    least_squares_ctes,
    union_over_factors,
    report_entries,
)

_LOADING_EXPR = f"coalesce({finite_or_null('{column}')}, 0)"
_EXPOSURE_TEMPLATE = f"SELECT cik, qtr, is_current, '{{name}}' AS factor, coalesce(sum(weight * {_LOADING_EXPR}), 0) AS exposure"

FACTOR_GRADIENTS = f"""
loaded AS (
  FROM (SELECT DISTINCT cik, qtr, is_current FROM lines)
  LEFT JOIN all_positions USING (cik, qtr, is_current) LEFT JOIN factor_loadings USING (ticker)),
exposures AS ({union_over_factors(f"{_EXPOSURE_TEMPLATE} FROM loaded GROUP BY cik, qtr, is_current")}),
pairs AS ({union_over_factors(f"SELECT factor AS factor_i, '{{name}}' AS factor_j, {_LOADING_EXPR} AS covariance FROM factor_cov")}),
gradients AS (
  SELECT cik, factor, exposure, coalesce(gradient, 0) AS gradient FROM exposures
  LEFT JOIN (SELECT cik, factor_i AS factor, sum(covariance * exposure) AS gradient
             FROM exposures JOIN pairs ON factor = factor_j WHERE is_current GROUP BY cik, factor_i) USING (cik, factor)
  WHERE is_current)"""

PORTFOLIO_RISK_RUN = f"""
WITH {RISK}, {FACTOR_GRADIENTS}
SELECT cik, 0.95::DOUBLE AS ci, (SELECT count(*) FROM positions WHERE positions.cik = risk.cik) AS n_positions,
       var, var_date, es, factor_variance, sqrt(if(factor_variance >= 0, factor_variance, NULL)) AS factor_std
FROM risk JOIN (SELECT cik, sum(exposure * gradient) AS factor_variance FROM gradients GROUP BY cik) USING (cik)"""

REFRESH_RISK_FROM_FILINGS = f"""
WITH {report_entries("DESC")},
merged AS (
  SELECT holding_id, qtr, cik, NULL AS filing_id, ticker, market_value FROM holdings ANTI JOIN entries USING (qtr, cik)
  UNION ALL SELECT line_no, qtr, cik, filing_id, entry.ticker, entry.market_value FROM entries),
files AS (SELECT cik, max(qtr) AS qtr, last(filing_id ORDER BY qtr) AS filing_id FROM merged GROUP BY cik)
SELECT files.*, n_positions, var, es, factor_variance, baseline_var, var - baseline_var AS var_change
FROM files JOIN ({PORTFOLIO_RISK_RUN.replace("FROM holdings", "FROM merged")}) USING (cik)
LEFT JOIN (SELECT cik, var AS baseline_var FROM ({PORTFOLIO_RISK_RUN})) USING (cik)"""

FACTOR_EXPOSURE = f"WITH {POSITIONS}, {FACTOR_GRADIENTS} SELECT cik, qtr, factor, exposure FROM exposures"

FACTOR_RISK_CONTRIBUTION = f"""
WITH {POSITIONS}, {FACTOR_GRADIENTS}
SELECT cik, factor, exposure, exposure * gradient / nullif(sum(exposure * gradient) OVER filer, 0) AS risk_share,
       exposure * max(gradient) FILTER (factor = 'Mkt-RF') OVER filer / nullif(sum(exposure * gradient) OVER filer, 0)
         AS marginal_risk
FROM gradients WINDOW filer AS (PARTITION BY cik)"""

FACTOR_COVARIANCE = f"""
WITH {FACTOR_VALUES}
SELECT series_id, i.factor AS factor_i, j.factor AS factor_j, 252 * covar_samp(i.ret, j.ret) AS covariance,
       count(i.ret + j.ret) AS n_dates
FROM factor_values i JOIN factor_values j USING (series_id, trade_date) GROUP BY ALL"""

ESTIMATE_FACTOR_LOADINGS = f"""
WITH {STOCK_LOG_RETURNS}, {COMPLETE_ROWS},
observations AS (
  SELECT ticker, exp(ret) - 1 - rf / 100 AS excess, {repeat_template("{0} / 100 AS {0}")}
  FROM stock_returns JOIN complete_rows USING (trade_date)
  WHERE ret IS NOT NULL AND isfinite(rf) AND series_id = (SELECT min(series_id) FROM factor_returns)),
{least_squares_ctes("observations", "ticker", "excess", list(FIVE_FACTORS))}
SELECT ticker, avg(excess {repeat_template("- slope_{0} * {0}", separator=" ")}) AS alpha, {repeat_template("max(slope_{0}) AS {0}")},
       sqrt(sum(residual ** 2) / (count(*) - 6)) AS residual_std_err, count(*) AS n_obs
FROM fitted GROUP BY ticker HAVING count(*) >= 7"""
