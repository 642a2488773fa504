"""SQL equivalents of the reply jobs.

Results match only when JSON keys are unique: DuckDB keeps the first duplicate key, while the jobs keep the last.
"""

from tailmark.plans.shared_sql import POSITIONS, repeat_template


def _json_string(json_expr: str, key: str) -> str:
    return f"if(json_type({json_expr}, '$.{key}') = 'VARCHAR', json_extract_string({json_expr}, '$.{key}'), NULL)"


def _json_number(json_expr: str, key: str) -> str:
    is_number = f"json_type({json_expr}, '$.{key}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return f"if({is_number}, try_cast(json_extract_string({json_expr}, '$.{key}') AS DOUBLE), NULL)"


def _unnest_json_array(reply_kind: str, key: str) -> str:
    return f"""(
  SELECT reply_id, cik, generate_subscripts(items, 1)::INT AS place, unnest(items) AS item
  FROM (SELECT *, json_extract(json_text, '$.{key}[*]') AS items FROM checked WHERE reply_kind = '{reply_kind}'))"""


# DuckDB's JSON parser accepts trailing commas and NaN, so reject them explicitly outside string literals.
_VALIDATED_REPLIES_CTES = r"""
candidates AS (
  SELECT DISTINCT reply_id, cik, reply_kind, nullif(trim(CASE
           WHEN contains(reply_text, '```json') THEN regexp_extract(reply_text, '(?s)```json(.*?)(```|\z)', 1)
           WHEN contains(reply_text, '```') THEN regexp_extract(reply_text, '(?s)```(.*?)(```|\z)', 1)
           ELSE regexp_extract(reply_text, '(?s)\{.*\}') END, ' ' || chr(9) || chr(10) || chr(13)), '') AS candidate
  FROM model_replies),
checked AS (
  SELECT reply_id, cik, reply_kind,
         CASE WHEN candidate IS NULL THEN 'no_json'
              WHEN json_valid(candidate) AND starts_with(candidate, '{') AND NOT regexp_matches(
                regexp_replace(candidate, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf') THEN 'ok'
              ELSE 'invalid' END AS status,
         if(status = 'ok', candidate, NULL) AS json_text
  FROM candidates)"""

ADVICE = f"""{_VALIDATED_REPLIES_CTES},
advice AS (
  SELECT reply_id, place, cik,
         {repeat_template(f"{_json_string('item', '{0}')} AS {{0}}", ["ticker", "trade", "action_type", "priority"])}
  FROM {_unnest_json_array("trades", "trades")})"""

# All columns except the error message.
REPLY_JSON = f"WITH {_VALIDATED_REPLIES_CTES} SELECT reply_id, reply_kind, status, json_text FROM checked"

REPLY_RISK_FINDINGS = f"""
WITH {_VALIDATED_REPLIES_CTES}
SELECT reply_id, 'driver' AS finding, place, cik, {_json_string("item", "asset")} AS subject,
       {_json_string("item", "concern")} AS severity,
       {_json_number("item", "contribution")} AS contribution, {_json_number("item", "percentOfTotalRisk")} AS pct_of_total_risk,
       NULL::VARCHAR AS expected_impact
FROM {_unnest_json_array("risk_analysis", "riskDrivers")} WHERE place <= 3
UNION ALL
SELECT reply_id, 'recommendation', place, cik, {_json_string("item", "action")}, {_json_string("item", "priority")} AS priority,
       NULL, NULL, {_json_string("item", "expectedImpact")}
FROM {_unnest_json_array("risk_analysis", "recommendations")} WHERE priority IN ('Critical', 'High')"""

REPLY_TRADES = f"""
WITH {ADVICE}, {POSITIONS}
SELECT advice.*, place <= 3 AS is_headline, weight IS NOT NULL AS is_held
FROM advice LEFT JOIN positions USING (cik, ticker)"""

REPLY_STRESS_LOSSES = f"""
WITH {_VALIDATED_REPLIES_CTES}, {POSITIONS},
scenarios AS (SELECT *, json_extract(item, '$.affectedAssets[*]')[:3] AS assets FROM {_unnest_json_array("stress", "scenarios")}),
affected AS (SELECT reply_id, place, generate_subscripts(assets, 1)::INT AS slot, unnest(assets) AS hit FROM scenarios)
SELECT reply_id, place AS scenario_no, coalesce(slot, 0) AS asset_no, cik, {_json_string("item", "name")} AS scenario,
       {_json_number("item", "projectedValue")} AS projected_value, total_value - projected_value AS potential_loss,
       {_json_string("hit", "asset")} AS asset, {_json_number("hit", "impact")} AS asset_impact
FROM scenarios LEFT JOIN affected USING (reply_id, place) LEFT JOIN filers USING (cik)"""
