"""SQL equivalents of the what-if jobs."""

from tailmark.plans.replies_sql import ADVICE
from tailmark.plans.shared_sql import (
    RISK_ATTRIBUTION,
    HOLDING_LINES,
    RETURNS,
    RISK,
    POST_TRADE_POSITIONS,
    VALID_TRADES,
    finite_or_null,
    value_at_risk,
)

COMPARE_VAR_AFTER_TRADES = f"""
WITH {POST_TRADE_POSITIONS}, {RETURNS},
positions AS (
  SELECT *, coalesce(worth / nullif(sum(worth) OVER (PARTITION BY cik, is_after), 0), 0) AS weight
  FROM (SELECT cik, ticker, unnest([false, true]) AS is_after, unnest([opening_value, shares * price]) AS worth
        FROM traded SEMI JOIN valid_trades USING (cik))),
{value_at_risk("cik, is_after", "(SELECT DISTINCT cik, is_after FROM positions)", "positions")}
SELECT cik, b.var AS baseline_var, s.var AS scenario_var, s.var - b.var AS var_change,
       if(b.var = 0, 0, 100 * var_change / abs(b.var)) AS var_pct_change, s.es - b.es AS es_change
FROM risk b JOIN risk s USING (cik) WHERE s.is_after AND NOT b.is_after"""

_VAR_COMPARISON_COLUMNS = "risk.var AS baseline_var, after_risk.var AS scenario_var, after_risk.var - risk.var AS var_change"

PRE_TRADE_VAR = f"""
WITH {RISK}, {VALID_TRADES},
cases AS (
  SELECT trade_id, cik, ticker, shares * price AS paid, coalesce(total_value, 0) + paid AS new_total
  FROM valid_trades JOIN filers USING (cik)),
after_positions AS (
  SELECT trade_id, ticker, coalesce(sum(worth) / nullif(new_total, 0), 0) AS weight
  FROM (SELECT trade_id, p.ticker, market_value AS worth, new_total FROM cases JOIN positions p USING (cik)
        UNION ALL SELECT trade_id, ticker, paid, new_total FROM cases)
  GROUP BY trade_id, ticker, new_total),
{value_at_risk("trade_id", "cases", "after_positions", "after_")}
SELECT trade_id, cik, ticker, {_VAR_COMPARISON_COLUMNS} FROM cases JOIN risk USING (cik) JOIN after_risk USING (trade_id)"""

ADVISED_SALES_VAR = f"""
WITH {RISK}, {ADVICE},
cases AS (SELECT DISTINCT reply_id, cik FROM advice JOIN filers USING (cik)),
sold AS (SELECT DISTINCT reply_id, ticker FROM advice JOIN positions USING (cik, ticker) WHERE trade = 'sell'),
kept AS (FROM cases JOIN positions USING (cik) ANTI JOIN sold USING (reply_id, ticker)),
{value_at_risk("reply_id", "cases", "kept", "after_")}
SELECT reply_id, cik, (SELECT count(*) FROM sold WHERE sold.reply_id = cases.reply_id)::INT AS n_sold,
       {_VAR_COMPARISON_COLUMNS}
FROM cases JOIN risk USING (cik) JOIN after_risk USING (reply_id)"""


def _build_removal_cte(step: int) -> str:
    return f"""
removal_{step} AS MATERIALIZED (
  SELECT cik, {step} AS step_no, ticker, var_left AS var_after, var_left >= target AS reached, target
  FROM (SELECT cik, ticker, list_sort(list(pnl - part))[min(n_tail) + 1] AS var_left FROM held_{step - 1} GROUP BY ALL)
  JOIN (SELECT cik, var_after AS var_before, target FROM removal_{step - 1} WHERE NOT reached) USING (cik)
  QUALIFY row_number() OVER (PARTITION BY cik ORDER BY var_left DESC, ticker) = 1 AND var_left - var_before >= 1e-12),
held_{step} AS MATERIALIZED (
  SELECT * REPLACE (sum(part) OVER (PARTITION BY cik, trade_date) AS pnl)
  FROM held_{step - 1} SEMI JOIN removal_{step} USING (cik) ANTI JOIN removal_{step} USING (cik, ticker))"""


_STEPS = range(1, 11)

REDUCE_VAR_TO_TARGET = f"""
WITH {RISK_ATTRIBUTION},
held_0 AS (FROM contributions),
removal_0 AS (SELECT cik, var AS var_after, var >= 0 AS reached, 0.8 * var AS target FROM risk),
{",".join(map(_build_removal_cte, _STEPS))}
SELECT * EXCLUDE (target) FROM ({" UNION ALL ".join(f"FROM removal_{step}" for step in _STEPS)})"""

STRESS_IMPACT = f"""
WITH {HOLDING_LINES},
latest AS (
  SELECT scenario, ticker, {finite_or_null("impact_pct")} AS shock FROM shocks
  QUALIFY row_number() OVER (PARTITION BY scenario, ticker ORDER BY shock_id DESC) = 1),
outcomes AS (
  SELECT cik, scenario, coalesce(sum(market_value), 0) AS total_value,
         0 - coalesce(sum(market_value * shock / 100), 0) AS loss, count(*) FILTER (shock <> 0) AS n_shocked
  FROM (SELECT *, unnest((SELECT list(DISTINCT scenario) FROM shocks)) AS scenario FROM lines WHERE is_current)
  LEFT JOIN latest USING (scenario, ticker) GROUP BY cik, scenario)
SELECT cik, scenario, total_value, total_value - loss AS projected_value, loss,
       -100 * loss / nullif(total_value, 0) AS impact_pct, n_shocked
FROM outcomes"""

STRESS_SUMMARY = f"""
SELECT cik, first(scenario ORDER BY loss DESC, scenario) AS worst_scenario, max(loss) AS worst_loss,
       first(scenario ORDER BY loss, scenario) AS best_scenario, 0 - min(loss) AS best_gain,
       avg(impact_pct) AS average_impact_pct
FROM ({STRESS_IMPACT}) GROUP BY cik"""
