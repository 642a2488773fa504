"""SQL for the final state of each streaming output table, once all input has been processed."""

from tailmark.plans.shared_sql import (
    COMPLETE_ROWS,
    PRICES,
    RISK,
    VALID_TRADES,
    repeat_template,
    finite_or_null,
    report_entries,
)
from tailmark.streaming.regimes import DEFAULT_CENTRES

FILING_POSITIONS = f"""
WITH {report_entries("DESC")}
SELECT qtr, cik, entry.ticker AS ticker, filing_id, entry.shrs_or_prn_amt.ssh_prnamt AS shares,
       worth / nullif(shares, 0) AS price, worth / nullif(sum(worth) OVER (PARTITION BY qtr, cik), 0) AS weight
FROM (SELECT *, {finite_or_null("entry.market_value")} AS worth FROM entries)
QUALIFY ticker IS NOT NULL AND row_number() OVER (PARTITION BY qtr, cik, ticker ORDER BY line_no DESC) = 1"""

LATEST_QUOTES = f"""
WITH {PRICES}
SELECT ticker, n_dates, last_date, latest[1] AS last_close, latest[2] AS previous_close,
       last_close / nullif(previous_close, 0) - 1 AS last_return
FROM (SELECT ticker, count(close_price) AS n_dates, max(trade_date) FILTER (close_price IS NOT NULL) AS last_date,
             list(close_price ORDER BY trade_date DESC) FILTER (close_price IS NOT NULL) AS latest
      FROM closes GROUP BY ticker)"""

CURRENT_VAR = f"""
WITH {RISK}
SELECT cik, (SELECT max(trade_date) FROM calendar) AS as_of, (SELECT count(*) FROM calendar)::INT AS n_dates, var, es
FROM risk"""

TRADE_TOTALS = f"""
WITH {VALID_TRADES}
SELECT cik, ticker, traded_at::DATE AS trade_date, count(*) AS n_trades, sum(shares) AS net_shares,
       sum(abs(shares * price)) AS gross_value, last(price ORDER BY traded_at, trade_id) AS last_price
FROM valid_trades GROUP BY ALL"""

_CENTROID_DISTANCE = f"list_distance([{repeat_template('{0}')}], {{0}}::DOUBLE[])"

REGIME_COUNTS = f"""
WITH {COMPLETE_ROWS}
SELECT series_id, date_trunc('month', trade_date)::DATE AS month_start,
       (list_position(gaps, list_min(gaps)) - 1)::INT AS regime, count(*) AS n_dates, max(trade_date) AS last_date
FROM (SELECT *, [{repeat_template(_CENTROID_DISTANCE, map(list, DEFAULT_CENTRES))}] AS gaps FROM complete_rows) GROUP BY ALL"""
