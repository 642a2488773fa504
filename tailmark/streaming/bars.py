"""Streaming updates of quotes and value at risk from new, late and corrected daily bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailmark.functions.numbers import ratio
from tailmark.operators.holdings import current_positions
from tailmark.operators.prices import Calendar
from tailmark.operators.scenarios import Scenarios, build_return_vectors
from tailmark.operators.skew import skew_aware_join
from tailmark.operators.tiles import GroupedRows
from tailmark.operators.var import DEFAULT_LEVEL, value_at_risk
from tailmark.runtime import checkpoint
from tailmark.sources.close_store import CloseStore, record_bars
from tailmark.sources.filer_store import FilerBuckets
from tailmark.sources.files import read_table_or_empty, write_table
from tailmark.sources.tables import read_table
from tailmark.streaming.feed import Pace, run_file_stream

_MONTH_ENDS = "ticker string, n_dates bigint, latest array<struct<trade_date: date, close_price: double>>, month date"
_QUOTES = "ticker string, n_dates bigint, last_date date, last_close double, previous_close double, last_return double"
_RISK = "cik string, as_of date, n_dates int, var double, es double"


def stream_latest_quotes(
    spark: SparkSession, landing: str, output: str, pace: Pace = Pace()
) -> DataFrame:
    """Incrementally update each ticker's latest valid close and daily return, then return the stored quotes.

    A correction can invalidate any date, so the last two closes alone are not enough state. The last two closes
    of each month are stored instead, and a batch recomputes only the affected months.
    """

    def process_batch(bars: DataFrame) -> None:
        write_table(
            _summarize_monthly_closes(record_bars(bars, output)),
            f"{output}/month_ends",
            partition_by=["month"],
        )
        write_table(
            _build_latest_quotes(
                read_table_or_empty(spark, f"{output}/month_ends", _MONTH_ENDS)
            ),
            f"{output}/quotes",
        )

    run_file_stream(spark, "daily_bars", landing, output, process_batch, pace)
    return read_table_or_empty(spark, f"{output}/quotes", _QUOTES)


def _summarize_monthly_closes(closes: DataFrame) -> DataFrame:
    """Count the valid closes for each ticker and month, and keep the latest two."""
    valid_closes_sql = (
        "collect_list(IF(close_price IS NULL, NULL, struct(trade_date, close_price)))"
    )
    return closes.groupBy("ticker", "month").agg(
        F.expr("count(close_price) AS n_dates"),
        F.expr(f"slice(sort_array({valid_closes_sql}, false), 1, 2) AS latest"),
    )


def _build_latest_quotes(month_ends: DataFrame) -> DataFrame:
    latest_closes = F.expr("sort_array(flatten(collect_list(latest)), false) AS latest")
    ticker_summaries = month_ends.groupBy("ticker").agg(
        F.expr("sum(n_dates) AS n_dates"), latest_closes
    )
    quotes = ticker_summaries.selectExpr(
        "ticker",
        "n_dates",
        "get(latest, 0).trade_date AS last_date",
        "get(latest, 0).close_price AS last_close",
        "get(latest, 1).close_price AS previous_close",
    )
    return quotes.withColumn("last_return", ratio("last_close", "previous_close") - 1)


def stream_var_refresh(
    spark: SparkSession,
    landing: str,
    data_dir: str,
    output: str,
    level: float = DEFAULT_LEVEL,
    pace: Pace = Pace(),
) -> DataFrame:
    """Refresh the value at risk of the holdings in ``data_dir`` as bars arrive, and return the stored risk table.

    A batch is committed only after both the prices and the risk are written, so they are consistent after
    a restart. A batch that adds a date changes every portfolio's tail. Any other batch recomputes only the
    portfolios that hold its tickers.
    """
    all_positions = current_positions(read_table(spark, data_dir, "holdings"))
    portfolios = GroupedRows.of(
        all_positions.select("cik", "ticker", "weight"), ["cik"]
    )
    close_store = CloseStore(spark, output)
    risk_store = FilerBuckets(spark, f"{output}/risk", within=())

    def process_batch(bars: DataFrame) -> None:
        close_store.upsert(bars)
        closes = close_store.read()
        weights = portfolios.rows
        if not (dates := Calendar.of(closes).dates):
            return
        is_calendar_unchanged = (
            risk_store.exists()
            and risk_store.read(_RISK).filter(f"n_dates <> {len(dates)}").isEmpty()
        )
        if is_calendar_unchanged:
            holders = skew_aware_join(
                weights,
                bars.select("ticker").distinct(),
                ["ticker"],
                spread_by="cik",
                how="left_semi",
            )
            positions = skew_aware_join(
                weights,
                holders.select("cik").distinct(),
                ["cik"],
                spread_by="ticker",
                how="left_semi",
            )
            scenarios = Scenarios.build(positions, closes, only_held=True)
        else:
            scenarios = Scenarios(portfolios, *build_return_vectors(closes))
        risk = value_at_risk(scenarios, [level])
        calendar_columns = [
            F.lit(dates[-1]).alias("as_of"),
            F.lit(len(dates)).alias("n_dates"),
        ]
        risk_store.replace(
            checkpoint(risk.select("cik", *calendar_columns, "var", "es"))
        )

    run_file_stream(spark, "daily_bars", landing, output, process_batch, pace)
    return risk_store.read(_RISK)
