"""SQL equivalents of the regime statistics jobs."""

from tailmark.plans.shared_sql import (
    COMPLETE_ROWS,
    RETURNS,
    repeat_template,
    union_over_factors,
)

_REGIMES = range(3)
_OBSERVATION_TEMPLATE = "SELECT series_id, trade_date, label, move, '{name}' AS factor, {column} / 100 AS ret FROM labelled"

_OBSERVATIONS_CTES = f"""{COMPLETE_ROWS},
labelled AS (
  SELECT *, abs(mkt_rf) AS move, CASE WHEN move <= 0.5 THEN 0 WHEN move <= 1.5 THEN 1 ELSE 2 END AS label
  FROM complete_rows),
observations AS ({union_over_factors(_OBSERVATION_TEMPLATE)}),
members AS (
  SELECT *, (label = regime)::DOUBLE AS hard,
         1 / (abs(move - regime) + 1e-10) / ({repeat_template("1 / (abs(move - {0}) + 1e-10)", _REGIMES, " + ")}) AS soft
  FROM (SELECT *, unnest([0, 1, 2]) AS regime FROM observations))"""


def _build_metrics_query(weight_column: str) -> str:
    return f"""
WITH {_OBSERVATIONS_CTES}
SELECT series_id, regime, factor, floor(sum({weight_column}))::BIGINT AS n_observations,
       252 * sum({weight_column} * ret) / sum({weight_column}) AS mean_return,
       if(n_observations > 1 AND min(ret) < max(ret), sqrt(252) * stddev_samp(ret), 0) AS std_dev,
       if(std_dev > 0, mean_return / std_dev, 0) AS sharpe,
       if(n_observations > 1, product(1 + ret) - 1, 0) AS cumulative_return,
       if(n_observations > 0, max(ret), 0) AS best_return, if(n_observations > 0, min(ret), 0) AS worst_return,
       if(n_observations > 0, count(*) FILTER (ret > 0) / n_observations, 0) AS win_rate
FROM members WHERE {weight_column} > 0 GROUP BY series_id, regime, factor"""


def _format_decimal(expr: str, decimals: int) -> str:
    return f"round(({expr})::DECIMAL(38, 8), {decimals})::VARCHAR"


REGIME_METRICS_HARD = _build_metrics_query("hard")

REGIME_METRICS_SOFT = _build_metrics_query("soft")

REGIME_SHARPE_TABLE = f"""
SELECT series_id, factor, {repeat_template("max(sharpe) FILTER (regime = {0}) AS regime_{0}", _REGIMES)}
FROM ({REGIME_METRICS_HARD}) GROUP BY series_id, factor"""

_PERCENT_TEMPLATE = f"{_format_decimal('100 * {0}', 2)} || '%' AS {{0}}"

FORMAT_REGIME_METRICS = f"""
SELECT * REPLACE ({repeat_template(_PERCENT_TEMPLATE, ["mean_return", "std_dev", "cumulative_return", "best_return", "worst_return"])},
                  {_format_decimal("sharpe", 2)} AS sharpe, {_format_decimal("100 * win_rate", 1)} || '%' AS win_rate)
FROM ({REGIME_METRICS_HARD})"""

REGIME_CHARACTERISTICS = f"""
WITH {_OBSERVATIONS_CTES}
SELECT series_id, regime, factor, avg(ret) FILTER (hard = 1) AS hard_mean, sum(soft * ret) / sum(soft) AS soft_mean
FROM members GROUP BY series_id, regime, factor"""

REGIME_OCCURRENCE = f"""
WITH {_OBSERVATIONS_CTES},
steps AS (SELECT *, lead(label) OVER (PARTITION BY series_id ORDER BY trade_date) AS next_label FROM labelled)
SELECT series_id, regime, count(*) FILTER (label = regime) AS n_dates, 100 * n_dates / count(*) AS pct_of_total,
       min(trade_date) FILTER (label = regime) AS first_date, max(trade_date) FILTER (label = regime) AS last_date,
       {repeat_template("count(*) FILTER (label = regime AND next_label = {0}) AS next_{0}", _REGIMES)}
FROM (SELECT *, unnest([0, 1, 2]) AS regime FROM steps) GROUP BY series_id, regime"""

REGIME_FACTOR_COVARIANCE = f"""
WITH {_OBSERVATIONS_CTES}
SELECT series_id, label AS regime, i.factor AS factor_i, j.factor AS factor_j, count(*) AS n_dates,
       252 * covar_samp(i.ret, j.ret) AS covariance,
       if(min(i.ret) < max(i.ret) AND min(j.ret) < max(j.ret), corr(i.ret, j.ret), NULL) AS correlation
FROM observations i JOIN observations j USING (series_id, trade_date, label)
GROUP BY series_id, label, i.factor, j.factor HAVING count(*) >= 2"""

_Z_SCORE_TEMPLATE = "if(min(ret) OVER w < max(ret) OVER w, (ret - avg(ret) OVER w) / {0}(ret) OVER w, 0)"

STANDARDIZE_FEATURES = f"""
WITH {_OBSERVATIONS_CTES}
SELECT series_id, trade_date, factor, {_Z_SCORE_TEMPLATE.format("stddev_samp")} AS z_sample, {_Z_SCORE_TEMPLATE.format("stddev_pop")} AS z_population
FROM observations WINDOW w AS (PARTITION BY series_id, factor)"""

MARKET_FEATURES = f"""
WITH {RETURNS}
SELECT trade_date, avg(stddev_samp(ret)) OVER (ORDER BY trade_date ROWS 19 PRECEDING) AS volatility,
       avg(avg(ret)) OVER (ORDER BY trade_date ROWS 59 PRECEDING) AS momentum,
       avg(max(ret) - min(ret)) OVER (ORDER BY trade_date ROWS 29 PRECEDING) AS drawdown
FROM returns WHERE ticker <> '^MKT' GROUP BY trade_date QUALIFY row_number() OVER (ORDER BY trade_date) >= 60"""
