"""SQL equivalents of the holdings jobs."""

from tailmark.plans.shared_sql import (
    CLEANED_POSITIONS,
    HOLDING_LINES,
    POSITIONS,
    PRICES,
    POST_TRADE_POSITIONS,
    UNPADDED_POSITIONS,
    repeat_template,
    finite_or_null,
)

_INSTRUMENTS_CTE = """
instruments AS (
  SELECT if(list_name = 'other', act_symbol, symbol) AS ticker, true AS is_listed, security_name FROM listings
  QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY listing_id DESC) = 1)"""

CLEAN_HOLDINGS = f"WITH {CLEANED_POSITIONS} SELECT * EXCLUDE (is_current) FROM cleaned"

CURRENT_POSITION_VIEW = f"WITH {CLEANED_POSITIONS} SELECT * FROM share_positions"

POSITION_INSTRUMENTS = f"""
WITH {_INSTRUMENTS_CTE}
SELECT holding_id, qtr, cik, ticker, coalesce(is_listed, false) AS is_listed, security_name
FROM holdings LEFT JOIN instruments USING (ticker)"""

NET_REPEATED_POSITIONS = f"""
WITH {HOLDING_LINES}
SELECT qtr, cik, ticker, count(*) AS n_lines, coalesce(sum(market_value), 0) AS net_value,
       coalesce(net_value / nullif(max(total_value), 0), 0) AS net_weight,
       coalesce(last(market_value ORDER BY holding_id) / nullif(max(total_value), 0), 0) AS last_weight
FROM lines WHERE ticker IS NOT NULL GROUP BY qtr, cik, ticker"""

ASSEMBLE_ENVIRONMENT = f"""
WITH {UNPADDED_POSITIONS}, {PRICES}, {_INSTRUMENTS_CTE},
names AS (
  SELECT ltrim(cik, '0') AS cik, min(company_name) AS portfolio_name
  FROM portfolios WHERE cik IS NOT NULL GROUP BY 1),
priced AS (
  SELECT ticker, count(close_price) AS n,
         last(close_price ORDER BY trade_date) FILTER (close_price IS NOT NULL) AS latest
  FROM closes GROUP BY ticker),
linked AS (
  SELECT cik, ticker, weight, security_name, coalesce(n, (SELECT count(*) FROM calendar)) AS n_prices,
         if(n IS NULL, 0, latest) AS last_price, {repeat_template(f"coalesce({finite_or_null('{0}')}, 0) AS {{0}}")}
  FROM positions LEFT JOIN instruments USING (ticker) LEFT JOIN priced USING (ticker)
  LEFT JOIN factor_loadings USING (ticker))
SELECT cik, ticker, portfolio_name, linked.* EXCLUDE (cik, ticker) FROM names LEFT JOIN linked USING (cik)"""

PRICE_COVERAGE = f"""
WITH {POSITIONS}, flagged AS (SELECT *, ticker IN (SELECT ticker FROM daily_bars) AS is_priced FROM positions)
SELECT cik, count(*) FILTER (is_priced) AS n_priced, count(*) FILTER (NOT is_priced) AS n_unpriced,
       coalesce(sum(weight) FILTER (is_priced), 0) AS priced_weight,
       coalesce(sum(weight) FILTER (NOT is_priced), 0) AS unpriced_weight,
       first(ticker ORDER BY abs(weight) DESC, ticker) FILTER (NOT is_priced) AS largest_unpriced
FROM filers LEFT JOIN flagged USING (cik) GROUP BY cik"""

PORTFOLIO_VALUE_HISTORY = f"""
WITH {CLEANED_POSITIONS}, {PRICES}
SELECT cik, trade_date, coalesce(sum(shares * close_price), 0) AS portfolio_value,
       count(*) FILTER (date_index IS NOT NULL AND close_price IS NULL) AS n_missing
FROM (SELECT *, unnest((SELECT list(trade_date) FROM calendar)) AS trade_date FROM share_positions)
LEFT JOIN grid USING (ticker, trade_date) GROUP BY cik, trade_date"""

APPLY_TRADES = f"""
WITH {POST_TRADE_POSITIONS}
SELECT cik, ticker, shares, price,
       if(max(n_trades) OVER filer > 0, shares * price / nullif(sum(shares * price) OVER filer, 0), opening_weight)
         AS weight,
       n_trades
FROM traded WINDOW filer AS (PARTITION BY cik)"""

LITERAL_TRADE_WEIGHTS = f"""
WITH {POST_TRADE_POSITIONS},
last_prices AS (SELECT cik, last(price ORDER BY traded_at, trade_id) AS last_price FROM valid_trades GROUP BY cik),
opening AS (SELECT cik, sum(opening_value) AS total FROM traded GROUP BY cik)
SELECT cik, ticker, weight, shares * last_price / nullif(total, 0) AS literal_weight
FROM ({APPLY_TRADES}) JOIN opening USING (cik) LEFT JOIN last_prices USING (cik)"""

WRITE_NAMED_PORTFOLIOS = f"""
WITH {UNPADDED_POSITIONS},
names AS (
  SELECT ltrim(cik, '0') AS cik, min(company_name) AS port_name
  FROM portfolios WHERE company_name <> '' GROUP BY 1)
SELECT cik, ticker AS asset, port_name, market_value AS asset_value FROM positions JOIN names USING (cik)"""

PORTFOLIO_PRICES = f"""
WITH {POSITIONS}, {PRICES}
SELECT cik, ticker, trade_date, if(date_index IS NULL, 0, close_price) AS price
FROM (SELECT *, unnest((SELECT list(trade_date) FROM calendar)) AS trade_date FROM positions)
LEFT JOIN grid USING (ticker, trade_date)"""

POSITION_CHANGES = f"""
WITH {CLEANED_POSITIONS},
reports AS (
  SELECT *, lag(qtr) OVER (PARTITION BY cik ORDER BY qtr) AS prev_qtr FROM (SELECT DISTINCT cik, qtr FROM holdings)
  QUALIFY prev_qtr IS NOT NULL),
held AS (
  SELECT cik, qtr, ticker, coalesce(sum(shares), 0) AS n, coalesce(sum(market_value), 0) AS amount,
         count(shares) < count(*) AS is_unknown
  FROM cleaned WHERE ticker IS NOT NULL GROUP BY ALL),
later AS (FROM reports JOIN held USING (cik, qtr)),
earlier AS (FROM reports JOIN (SELECT * RENAME (qtr AS prev_qtr) FROM held) USING (cik, prev_qtr)),
compared AS (
  SELECT cik, qtr, ticker, prev_qtr, earlier.n IS NULL AS is_opened, later.n IS NULL AS is_closed,
         earlier.is_unknown OR later.is_unknown AS is_unknown,
         coalesce(later.n, 0) AS shares, shares - coalesce(earlier.n, 0) AS share_change,
         coalesce(later.amount, 0) AS market_value, market_value - coalesce(earlier.amount, 0) AS value_change
  FROM later FULL JOIN earlier USING (cik, qtr, prev_qtr, ticker))
SELECT cik, qtr, ticker, prev_qtr,
       CASE WHEN is_opened THEN 'opened' WHEN is_closed THEN 'closed' WHEN is_unknown THEN 'unknown'
            WHEN share_change > 1e-6 THEN 'added' WHEN share_change < -1e-6 THEN 'trimmed'
            ELSE 'unchanged' END AS action,
       shares, share_change, market_value, value_change
FROM compared"""
