"""SQL equivalents of the tail risk attribution, diversification and hedging jobs."""

from tailmark.plans.shared_sql import (
    FACTOR_VALUES,
    RISK,
    finite_or_null,
    union_over_factors,
    tail_size,
)

_EXPOSURE = f"""
SELECT cik, '{{name}}' AS factor, coalesce(sum(weight * {finite_or_null("{column}")}), 0) AS exposure
FROM filers LEFT JOIN (FROM positions SEMI JOIN daily_bars USING (ticker)) USING (cik)
LEFT JOIN factor_loadings USING (ticker) GROUP BY cik"""

TAIL_LOSS_BY_FACTOR = f"""
WITH {RISK}, {FACTOR_VALUES},
home AS (FROM factor_values WHERE series_id = (SELECT min(series_id) FROM factor_returns)),
parts AS (
  SELECT cik, factor, exposure, sum(exposure * coalesce(ret, 0)) FILTER (place = n_tail + 1) AS var_part,
         avg(exposure * coalesce(ret, 0)) FILTER (place <= n_tail) AS es_part
  FROM ({union_over_factors(_EXPOSURE)}) JOIN pnl USING (cik) LEFT JOIN home USING (factor, trade_date) GROUP BY ALL)
FROM parts UNION ALL
SELECT cik, 'Residual', NULL, var - sum(var_part), es - sum(es_part)
FROM parts JOIN risk USING (cik) GROUP BY cik, var, es"""

PORTFOLIO_DIVERSIFICATION = f"""
WITH {RISK},
alone AS (
  SELECT cik, weight, list_sort(list(weight * coalesce(ret, 0))) AS outcomes,
         bool_or(place = n_tail + 1 AND weight * coalesce(ret, 0) > 1e-12) AS gains
  FROM positions JOIN pnl USING (cik) LEFT JOIN returns USING (ticker, trade_date) GROUP BY cik, ticker, weight)
SELECT cik, var, es, coalesce(sum(outcomes[n_tail + 1]), 0) AS standalone_var,
       if(n_tail > 0, coalesce(sum(list_avg(outcomes[:n_tail])), 0), NULL) AS standalone_es,
       var - standalone_var AS var_benefit, es - standalone_es AS es_benefit, count(*) FILTER (gains) AS n_diversifiers,
       sum(abs(weight)) ** 2 / nullif(sum(weight ** 2), 0) AS effective_positions
FROM risk LEFT JOIN alone USING (cik) GROUP BY cik, var, es, n_tail"""

INDEX_HEDGE = f"""
WITH {RISK},
moves AS (
  SELECT trade_date, ret AS move FROM returns WHERE ticker = '^MKT' QUALIFY lag(price) OVER (ORDER BY trade_date) <> 0),
used AS (FROM filers LEFT JOIN (FROM pnl JOIN moves USING (trade_date)) USING (cik)),
sized AS (
  SELECT cik, count(move)::INT AS n_dates, {tail_size("count(move)")} AS k,
         if(count(DISTINCT move) > 1, regr_slope(pnl, move), 0) AS hedge_ratio,
         hedge_ratio * coalesce(any_value(total_value), 0) AS hedge_notional
  FROM used GROUP BY cik),
series AS (
  SELECT cik, list_sort(list(pnl)) AS baseline, list_sort(list(pnl - hedge_ratio * move)) AS hedged
  FROM used JOIN sized USING (cik) GROUP BY cik)
SELECT cik, n_dates, hedge_ratio, hedge_notional,
       baseline[k + 1] AS baseline_var, list_avg(baseline[:k]) AS baseline_es,
       hedged[k + 1] AS hedged_var, list_avg(hedged[:k]) AS hedged_es
FROM sized JOIN series USING (cik)"""
