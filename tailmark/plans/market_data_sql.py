"""SQL equivalents of the market data jobs."""

from tailmark.plans.shared_sql import PRICES, RETURNS

IMPORT_CLOSE_SERIES = f"""
WITH {PRICES}
SELECT ticker, strftime(trade_date, '%Y%m%d') AS date_text, close_price, bar_id FROM closes
WHERE trade_date >= DATE '2020-09-30' AND trade_date < DATE '2025-09-30'"""

PRICE_MATRIX_ROUNDTRIP = (
    f"WITH {PRICES} SELECT trade_date, ticker, close_price AS price FROM grid"
)

CSV_PRICE_MATRIX = PRICE_MATRIX_ROUNDTRIP

SIMPLE_RETURNS = f"WITH {RETURNS} SELECT ticker, trade_date, price, ret FROM returns"
