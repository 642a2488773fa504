"""SQL equivalents of out-of-sample prediction with the default k-means centres and Gaussian mixture."""

from tailmark.plans.regime_models import DEFAULT_CENTRES
from tailmark.plans.shared_sql import COMPLETE_ROWS, repeat_template


def _out_of_sample_ctes(stddev_func: str) -> str:
    return f"""{COMPLETE_ROWS},
scaling AS (
  SELECT series_id,
         {repeat_template(f"avg({{0}}) AS mean_{{0}}, if(min({{0}}) < max({{0}}), {stddev_func}({{0}}), NULL) AS scale_{{0}}")}
  FROM complete_rows WHERE trade_date < DATE '2025-01-01' GROUP BY series_id),
new_rows AS (
  SELECT series_id, trade_date, [{repeat_template("coalesce(({0} - mean_{0}) / scale_{0}, 0)")}] AS z
  FROM complete_rows JOIN scaling USING (series_id) WHERE trade_date >= DATE '2025-01-01')"""


_PROBABILITY_COLUMNS = ", ".join(
    f"odds[{regime + 1}] / list_sum(odds) AS p{regime}" for regime in range(3)
)

KMEANS_PREDICT = f"""
WITH {_out_of_sample_ctes("stddev_pop")}
SELECT series_id, trade_date, (list_position(gaps, list_min(gaps)) - 1)::INT AS regime, list_min(gaps) AS distance,
       {_PROBABILITY_COLUMNS}
FROM (SELECT *, list_transform(gaps, lambda gap: 1 / (gap + 1e-10)) AS odds
      FROM (SELECT *, [{repeat_template("list_distance(z, {0}::DOUBLE[])", map(list, DEFAULT_CENTRES))}] AS gaps FROM new_rows))"""


def _log_odds(weight: float, mean: float, variance: float) -> str:
    """Build the SQL expression for a mixture component's unnormalized log posterior.

    With all correlations 0.2, the inverse correlation matrix of five features is (I - 11' / 9) / 0.8.
    """
    sum_squares, sum_deviations = (
        f"list_sum(list_transform(z, lambda x: (x - {mean}) ** {power}))"
        for power in (2, 1)
    )
    return f"ln({weight}) - 2.5 * ln({variance}) - ({sum_squares} - {sum_deviations} ** 2 / 9) / (1.6 * {variance})"


GMM_PREDICT = f"""
WITH {_out_of_sample_ctes("stddev_samp")},
scored AS (
  SELECT *, [{_log_odds(0.6, 0.1, 0.5)}, {_log_odds(0.3, 0, 1)}, {_log_odds(0.1, -0.3, 4)}] AS scores FROM new_rows)
SELECT series_id, trade_date, (list_position(scores, list_max(scores)) - 1)::INT AS regime, {_PROBABILITY_COLUMNS}
FROM (SELECT *, list_transform(scores, lambda score: exp(score - list_max(scores))) AS odds FROM scored)"""
