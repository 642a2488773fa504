"""Common table expressions (CTEs) shared by the jobs' SQL queries.

The queries use the DuckDB dialect and read the input tables as views. They favor readability over scalability.
"""

from collections.abc import Iterable, Mapping, Sequence

from tailmark.conventions import FIVE_FACTORS


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def repeat_template(
    template: str, names: Iterable = FIVE_FACTORS, separator: str = ", "
) -> str:
    """Render a SQL template once per name, substituting it for ``{0}``, and join the results."""
    return separator.join(template.format(name) for name in names)


def union_over_factors(template: str, factors: Mapping[str, str] = FIVE_FACTORS) -> str:
    """Build a UNION ALL of one query per factor, substituting ``{column}`` and ``{name}`` in the template."""
    return "\nUNION ALL ".join(
        template.format(column=column, name=name) for column, name in factors.items()
    )


def least_squares_ctes(
    source: str, key: str, target: str, regressors: Sequence[str]
) -> str:
    """Build CTEs that fit a least-squares regression per key using Gram-Schmidt orthogonalization.

    The final CTE, ``fitted``, contains the source rows with one ``slope_*`` column per regressor and the ``residual``.
    """
    window = f"OVER (PARTITION BY {key})"
    variables = [*regressors, target]
    ctes = [
        f"step_0 AS (SELECT *, {repeat_template(f'{{0}} - avg({{0}}) {window} AS {{0}}_0', variables)} FROM {source})"
    ]
    for i, basis in enumerate(regressors):
        projection_coef = f"coalesce(sum({basis}_{i} * {{0}}_{i}) {window} / nullif(sum({basis}_{i} ** 2) {window}, 0), 0)"
        columns = repeat_template(
            f"{projection_coef} AS {{0}}_on_{basis}, {{0}}_{i} - {{0}}_on_{basis} * {basis}_{i} AS {{0}}_{i + 1}",
            variables[i + 1 :],
        )
        ctes.append(f"step_{i + 1} AS (SELECT *, {columns} FROM step_{i})")
    slopes = [
        f"{target}_on_{name}{repeat_template(f' - {{0}}_on_{name} * slope_{{0}}', regressors[i + 1 :], '')} AS slope_{name}"
        for i, name in reversed(list(enumerate(regressors)))
    ]
    last_step = len(regressors)
    return ",\n".join(
        [
            *ctes,
            f"fitted AS (SELECT *, {', '.join(slopes)}, {target}_{last_step} AS residual FROM step_{last_step})",
        ]
    )


HOLDING_LINES = f"""
lines AS (
  SELECT *, sum(market_value) OVER (PARTITION BY cik, qtr) AS total_value,
         qtr = max(qtr) OVER (PARTITION BY cik) AS is_current
  FROM (SELECT * REPLACE ({finite_or_null("market_value")} AS market_value) FROM holdings))"""

POSITIONS = f"""{HOLDING_LINES},
all_positions AS (
  SELECT cik, qtr, ticker, is_current, market_value, total_value,
         coalesce(market_value / nullif(total_value, 0), 0) AS weight
  FROM lines WHERE ticker IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cik, qtr, ticker ORDER BY holding_id DESC) = 1),
positions AS (FROM all_positions WHERE is_current),
filers AS (SELECT cik, any_value(total_value) AS total_value FROM lines WHERE is_current GROUP BY cik)"""

UNPADDED_POSITIONS = POSITIONS.replace(
    "FROM holdings", "FROM (SELECT * REPLACE (ltrim(cik, '0') AS cik) FROM holdings)"
)

CLEANED_POSITIONS = rf"""{HOLDING_LINES},
parsed AS (
  SELECT *, count(shrs_or_prn_amt) OVER (PARTITION BY cik, qtr) > 0 AS is_raw,
         try_cast(regexp_extract(
           shrs_or_prn_amt, '[''"]sshPrnamt[''"]\s*:\s*(-?\d+(\.\d+)?)\s*[,}}]', 1) AS DOUBLE) AS n
  FROM lines),
cleaned AS (
  SELECT holding_id, qtr, cik, ticker,
         if(is_raw, n, {finite_or_null("shares")}) AS shares,
         if(is_raw, market_value / nullif(n, 0), {finite_or_null("price")}) AS price,
         market_value,
         if(is_raw, market_value / nullif(total_value, 0), {finite_or_null("weeight")}) AS weight,
         is_current
  FROM parsed),
share_positions AS (
  SELECT cik, ticker, coalesce(shares, 0) AS shares, price, weight FROM cleaned
  WHERE is_current AND ticker IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cik, ticker ORDER BY holding_id DESC) = 1)"""

VALID_TRADES = """
valid_trades AS (SELECT DISTINCT * FROM trades WHERE ticker IS NOT NULL AND isfinite(shares) AND isfinite(price))"""

POST_TRADE_POSITIONS = f"""{CLEANED_POSITIONS}, {VALID_TRADES},
traded AS (
  SELECT cik, ticker, coalesce(p.shares, 0) + coalesce(t.shares, 0) AS shares, coalesce(t.price, p.price) AS price,
         p.weight AS opening_weight, p.shares * p.price AS opening_value, coalesce(n, 0) AS n_trades
  FROM share_positions p
  FULL JOIN (SELECT cik, ticker, count(*) AS n, sum(shares) AS shares, last(price ORDER BY traded_at, trade_id) AS price
             FROM valid_trades GROUP BY ALL) t USING (cik, ticker))"""

PRICES = f"""
calendar AS (
  SELECT trade_date, (row_number() OVER (ORDER BY trade_date) - 1)::INT AS date_index
  FROM (SELECT DISTINCT trade_date FROM daily_bars)),
closes AS (
  SELECT ticker, trade_date, bar_id, {finite_or_null("close_price")} AS close_price FROM daily_bars
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY bar_id DESC) = 1),
grid AS (
  SELECT ticker, trade_date, date_index, close_price
  FROM (SELECT ticker, unnest((SELECT list(trade_date) FROM calendar)) AS trade_date
        FROM (SELECT DISTINCT ticker FROM daily_bars))
  JOIN calendar USING (trade_date) LEFT JOIN closes USING (ticker, trade_date))"""

RETURNS = f"""{PRICES},
returns AS (
  SELECT *, coalesce(price / nullif(lag(price) OVER (PARTITION BY ticker ORDER BY trade_date), 0) - 1, 0) AS ret
  FROM (SELECT ticker, trade_date, date_index,
               last_value(close_price IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY trade_date) AS price
        FROM grid))"""

STOCK_LOG_RETURNS = f"""{PRICES},
log_returns AS (
  SELECT *, ln(price / lag(price) OVER w) AS ret, ln(lag(price, 21) OVER w / lag(price, 273) OVER w) AS mom12m
  FROM (SELECT ticker, trade_date, date_index, if(close_price > 0, close_price, NULL) AS price FROM grid)
  WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)),
stock_returns AS (
  SELECT * FROM log_returns
  LEFT JOIN (SELECT trade_date, ret AS market_ret FROM log_returns WHERE ticker = '^MKT') USING (trade_date)
  WHERE ticker <> '^MKT')"""


def tail_size(n_dates: str, level: str = "0.95") -> str:
    return f"floor((1.0::DOUBLE - {level}::DOUBLE) * {n_dates})::INT"


def value_at_risk(keys: str, portfolios: str, positions: str, prefix: str = "") -> str:
    """Build the ``pnl`` and ``risk`` CTEs at the 95% confidence level. They must follow ``RETURNS`` in the query.

    In ``pnl``, the ``place`` column ranks each portfolio's dates from worst to best.
    """
    return f"""
{prefix}pnl AS (
  SELECT {keys}, trade_date, date_index, coalesce(amount, 0) AS pnl,
         row_number() OVER (PARTITION BY {keys} ORDER BY coalesce(amount, 0), trade_date)::INT AS place,
         {tail_size(f"count(*) OVER (PARTITION BY {keys})")} AS n_tail
  FROM (SELECT {keys}, unnest((SELECT list(trade_date) FROM calendar)) AS trade_date FROM {portfolios})
  JOIN calendar USING (trade_date)
  LEFT JOIN (SELECT {keys}, trade_date, sum(weight * ret) AS amount
             FROM {positions} JOIN returns USING (ticker) GROUP BY ALL) USING ({keys}, trade_date)),
{prefix}risk AS (
  SELECT {keys}, n_tail, min(pnl) FILTER (place = n_tail + 1) AS var,
         min(trade_date) FILTER (place = n_tail + 1) AS var_date,
         min(date_index) FILTER (place = n_tail + 1) AS var_index, avg(pnl) FILTER (place <= n_tail) AS es
  FROM {prefix}pnl GROUP BY {keys}, n_tail)"""


RISK = f"{POSITIONS}, {RETURNS}, {value_at_risk('cik', 'filers', 'positions')}"

LEAVE_ONE_OUT = """
contributions AS (
  SELECT cik, ticker, trade_date, pnl, place, n_tail, weight * coalesce(ret, 0) AS part
  FROM positions JOIN pnl USING (cik) LEFT JOIN returns USING (ticker, trade_date)),
attributed AS (
  SELECT *, var + var_left AS marginal_var, var_left - var AS removal_var
  FROM (SELECT cik, ticker, list_sort(list(pnl - part))[min(n_tail) + 1] AS var_left,
               min(part) FILTER (place = n_tail + 1) AS incremental_var,
               avg(part) FILTER (place <= n_tail) AS tail_contribution
        FROM contributions GROUP BY cik, ticker)
  JOIN positions USING (cik, ticker) JOIN risk USING (cik))"""

RISK_ATTRIBUTION = f"{RISK}, {LEAVE_ONE_OUT}"

_FACTOR_VALUES = f"""
SELECT series_id, trade_date, '{{name}}' AS factor, {finite_or_null("{column}")} / 100 AS ret FROM factor_returns"""

FACTOR_VALUES = (
    f"factor_values AS (SELECT DISTINCT * FROM ({union_over_factors(_FACTOR_VALUES)}))"
)

COMPLETE_ROWS = f"""
complete_rows AS (SELECT DISTINCT * FROM factor_returns WHERE {repeat_template("isfinite({0})", separator=" AND ")})"""

REPORTS = """
reports AS (
  SELECT *, year(filed_at) || 'Q' || quarter(filed_at) AS qtr FROM filings WHERE starts_with(form_type, '13F'))"""


def report_entries(sort_order: str, condition: str = "true") -> str:
    """Build the ``entries`` CTE from each filer's earliest (ASC) or latest (DESC) report in each quarter."""
    return f"""{REPORTS},
entries AS (
  SELECT qtr, cik, filing_id, generate_subscripts(holdings, 1)::INT AS line_no, unnest(holdings) AS entry
  FROM (FROM reports WHERE cik <> '' AND len(holdings) > 0 AND {condition}
        QUALIFY row_number() OVER (PARTITION BY qtr, cik ORDER BY filed_at {sort_order}, filing_id {sort_order}) = 1))"""
