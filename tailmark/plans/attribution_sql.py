"""SQL equivalents of the attribution jobs."""

from tailmark.plans.shared_sql import (
    RISK_ATTRIBUTION,
    LEAVE_ONE_OUT,
    RETURNS,
    repeat_template,
    value_at_risk,
)


def _ranking_ctes(source: str = "attributed") -> str:
    return f"""{RISK_ATTRIBUTION},
ranked AS (
  SELECT *, 'literal' AS ranking, row_number() OVER (PARTITION BY cik ORDER BY marginal_var, ticker)::INT AS place
  FROM {source}
  UNION ALL
  SELECT *, 'corrected', row_number() OVER (PARTITION BY cik ORDER BY removal_var DESC, ticker)::INT FROM {source})"""


_RANKED_COLUMNS = "cik, ranking, place, ticker, marginal_var, removal_var"

VAR_ATTRIBUTION = f"""
WITH {RISK_ATTRIBUTION}
SELECT cik, ticker, weight, incremental_var, tail_contribution, marginal_var, removal_var FROM attributed"""

EQUAL_WEIGHT_VAR = f"""
WITH {RETURNS},
positions AS (
  SELECT 'all' AS cik, ticker, 1 / count(*) OVER () AS weight
  FROM (SELECT DISTINCT ticker FROM daily_bars WHERE ticker <> '^MKT')),
{value_at_risk("cik", "(SELECT DISTINCT cik FROM positions)", "positions")}, {LEAVE_ONE_OUT}
SELECT ticker, var, var_date, es, incremental_var, marginal_var, removal_var,
       sum(incremental_var) OVER () AS total_incremental
FROM attributed"""

VAR_PROFILE = f"""
WITH {RISK_ATTRIBUTION}
SELECT cik, risk.var, count(ticker) AS n_positions, risk.n_tail,
       {repeat_template("avg({0}) AS mean_{0}, min({0}) AS min_{0}, max({0}) AS max_{0}", ["marginal_var", "removal_var"])}
FROM risk LEFT JOIN attributed USING (cik) GROUP BY ALL"""

TOP_RISK_POSITIONS = (
    f"WITH {_ranking_ctes()} SELECT {_RANKED_COLUMNS} FROM ranked WHERE place <= 10"
)

RANK_RISK_DRIVERS = f"""
WITH {RISK_ATTRIBUTION}
SELECT cik, ticker, row_number() OVER (PARTITION BY cik ORDER BY abs(incremental_var) DESC, ticker)::INT AS place,
       incremental_var, 100 * incremental_var / nullif(var, 0) AS pct_of_total_risk
FROM attributed"""

TRADE_CANDIDATES = f"""
WITH {_ranking_ctes()}
SELECT {_RANKED_COLUMNS}, coalesce(tail_contribution < 0, false) AS in_tail, market_value AS current_size,
       sum(market_value) OVER (PARTITION BY cik, ranking) AS total_size
FROM ranked QUALIFY place <= 10"""

REBALANCE_CANDIDATES = f"""
WITH {RISK_ATTRIBUTION}
SELECT cik, row_number() OVER (PARTITION BY cik ORDER BY market_value DESC, ticker)::INT AS place, ticker,
       market_value AS current_size, marginal_var, 0.8 * var AS target_var, target_var - var AS var_gap,
       1.2 * var AS literal_target_var
FROM attributed WHERE market_value > 0 QUALIFY place <= 20"""

HEDGE_CANDIDATES = f"""
WITH {_ranking_ctes("(FROM attributed WHERE tail_contribution < 0)")} SELECT {_RANKED_COLUMNS} FROM ranked WHERE place <= 5"""

# Covers every daily report column except the report text.
DAILY_RISK_FIGURES = f"""
WITH {_ranking_ctes()}
SELECT cik, 100 * risk.var AS var_pct, 100 * risk.es AS es_pct, count(DISTINCT ticker) AS n_positions, risk.n_tail,
       coalesce(string_agg(ticker, ',' ORDER BY place) FILTER (ranking = 'corrected' AND place <= 5), '')
         AS top_drivers,
       coalesce(string_agg(ticker, ',' ORDER BY place) FILTER (ranking = 'literal' AND place <= 5), '')
         AS top_drivers_literal
FROM risk LEFT JOIN ranked USING (cik) GROUP BY cik, risk.var, risk.es, risk.n_tail"""
