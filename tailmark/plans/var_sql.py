"""SQL equivalents of the value-at-risk jobs."""

from tailmark.plans.shared_sql import (
    RISK_ATTRIBUTION,
    FACTOR_VALUES,
    POSITIONS,
    RETURNS,
    RISK,
    tail_size,
    value_at_risk,
)

HISTORICAL_VAR = f"""
WITH {RISK},
by_level AS (
  SELECT *, {tail_size("(SELECT count(*) FROM calendar)", "ci")} AS k
  FROM (SELECT *, unnest([0.99, 0.97, 0.95]::DOUBLE[]) AS ci FROM pnl))
SELECT cik, ci, min(pnl) FILTER (place = k + 1) AS var, 0 - var AS var_loss,
       min(trade_date) FILTER (place = k + 1) AS var_date, min(date_index) FILTER (place = k + 1) AS var_index,
       avg(pnl) FILTER (place <= k) AS es, k AS n_tail
FROM by_level GROUP BY cik, ci, k"""

SCENARIO_PNL = f"WITH {RISK} SELECT cik, trade_date, pnl FROM pnl"

TAIL_SCENARIOS = f"WITH {RISK} SELECT cik, place, trade_date, date_index, pnl FROM pnl WHERE place <= n_tail"

CURRENCY_VAR = f"""
WITH {RISK}
SELECT cik, coalesce(total_value, 0) AS portfolio_value, 0 - var * portfolio_value AS currency_var,
       100 * currency_var / nullif(portfolio_value, 0) AS var_pct_of_value
FROM risk JOIN filers USING (cik)"""

VAR_BY_QUARTER = f"""
WITH {POSITIONS}, {RETURNS}, {value_at_risk("cik, qtr", "(SELECT DISTINCT cik, qtr FROM holdings)", "all_positions")}
SELECT cik, qtr, var, es, var - previous AS var_change,
       if(previous = 0, 0, 100 * var_change / abs(previous)) AS var_pct_change
FROM (SELECT *, lag(var) OVER (PARTITION BY cik ORDER BY qtr) AS previous FROM risk)"""

VAR_BY_REGIME = f"""
WITH {RISK},
regimes AS (
  SELECT trade_date, CASE WHEN abs(ret) > 0.015 THEN 2 WHEN abs(ret) > 0.005 THEN 1 ELSE 0 END AS regime
  FROM calendar LEFT JOIN (FROM returns WHERE ticker = '^MKT') USING (trade_date))
SELECT cik, regime, count(*)::INT AS n_dates, var AS baseline_var,
       list_sort(list(pnl))[{tail_size("count(*)")} + 1] AS regime_var, regime_var - var AS var_change,
       {tail_size("count(*)")} - n_tail AS tail_change
FROM pnl JOIN regimes USING (trade_date) JOIN risk USING (cik, n_tail) GROUP BY cik, regime, var, n_tail"""

ROLLING_VAR_BACKTEST = f"""
WITH {RISK},
rolled AS (
  SELECT cik, trade_date, pnl,
         if(date_index >= 252, list_sort(list(pnl) OVER year_before)[13], NULL) AS var
  FROM pnl WINDOW year_before AS (PARTITION BY cik ORDER BY trade_date ROWS BETWEEN 252 PRECEDING AND 1 PRECEDING))
SELECT cik, count(var)::INT AS n_tested, (count(*) FILTER (pnl < var))::INT AS n_breaches,
       n_breaches / nullif(n_tested, 0) AS breach_rate, last(var ORDER BY trade_date) AS latest_var
FROM rolled GROUP BY cik"""

SERIES_VAR_LOSS = f"""
WITH {FACTOR_VALUES}
SELECT series_id, factor, count(*) OVER (PARTITION BY series_id, factor) AS n_dates, 0 - ret AS var_loss,
       trade_date AS var_date
FROM factor_values WHERE ret IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY series_id, factor ORDER BY ret, trade_date)
        = {tail_size("n_dates", "0.99")} + 1"""

_SLOT_BY_TICKER = "(row_number() OVER (PARTITION BY cik ORDER BY ticker) - 1)::INT"

VAR_RESULTS_JSON = f"""
WITH {RISK_ATTRIBUTION}
SELECT cik, unnest(['ci', 'var', 'es', 'var_index']) AS field_name, 0 AS slot,
       unnest([0.95, var, es, var_index]::DOUBLE[]) AS figure
FROM risk
UNION ALL SELECT cik, 'tail_indexes', place - 1, date_index FROM pnl WHERE place <= n_tail
UNION ALL SELECT cik, 'marginal_var', {_SLOT_BY_TICKER}, marginal_var FROM attributed
UNION ALL SELECT cik, 'incremental_var', {_SLOT_BY_TICKER}, incremental_var FROM attributed"""

COMPONENT_PNL = f"""
WITH {POSITIONS}, {RETURNS}
SELECT cik, ticker, trade_date, weight * coalesce(ret, 0) AS contribution
FROM (SELECT *, unnest((SELECT list(trade_date) FROM calendar)) AS trade_date FROM positions)
LEFT JOIN returns USING (ticker, trade_date)"""
