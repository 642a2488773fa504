"""Transform the line items of quarterly holdings reports into weighted positions.

A *file* is the set of lines for one filer (``cik``) and quarter (``qtr``). A filer's *current* file is the one
for its latest quarter. A *position* is the last line for a ticker in a file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailmark.functions.numbers import finite, null_as_zero, ratio
from tailmark.functions.text import extract_share_count
from tailmark.operators.skew import JoinSide, skew_aware_join

FILE_KEYS = ("cik", "qtr")

# Salt by ranges of holding_id, so a typical file falls into one bucket and a very large one into up to 4096.
_SALT_EXPR = "pmod(shiftright(holding_id, 12), 4096)"


def with_file_totals(
    holdings: DataFrame, current_only: bool = False, **sums: str
) -> DataFrame:
    """Add the per-file ``total_value`` to each line, plus the per-file sum of each SQL expression in ``sums``.

    The aggregation and the join back are salted, so no single task receives all of a large file.
    """
    sums = {"total_value": "market_value", **sums}
    salted = holdings.withColumns(
        {"market_value": finite("market_value"), "_slice": F.expr(_SALT_EXPR)}
    )
    subtotals = salted.groupBy(*FILE_KEYS, "_slice").agg(
        *[F.expr(f"sum({expr}) AS {name}") for name, expr in sums.items()]
    )
    if current_only:
        subtotals = subtotals.selectExpr(
            "*", "max(qtr) OVER (PARTITION BY cik) AS latest"
        ).filter("qtr = latest")
    file_totals = subtotals.selectExpr(
        *FILE_KEYS,
        "_slice",
        *(f"sum({name}) OVER (PARTITION BY cik, qtr) AS {name}" for name in sums),
    )
    return salted.join(JoinSide.of(file_totals).table, [*FILE_KEYS, "_slice"]).drop(
        "_slice"
    )


def compute_portfolio_values(holdings: DataFrame) -> DataFrame:
    """Compute the ``total_value`` of each filer's current file, or null if no line has a value."""
    file_totals = holdings.groupBy(*FILE_KEYS).agg(
        F.sum(finite("market_value")).alias("total_value")
    )
    return file_totals.groupBy("cik").agg(
        F.max_by("total_value", "qtr").alias("total_value")
    )


def clean(
    holdings: DataFrame, current_only: bool = False, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Populate shares, price and weight for every line, passing through any ``extra_columns``.

    Raw files store the share count as a serialized dict, and their price and weight are derived. Files
    rewritten by the legacy cleaner keep their values, and their misspelled weight column is renamed.
    """

    def raw_or_legacy(raw_value: Column, legacy_column: str) -> Column:
        return F.when(F.expr("n_dict_texts > 0"), raw_value).otherwise(
            finite(legacy_column)
        )

    lines = with_file_totals(
        holdings, current_only, n_dict_texts="int(shrs_or_prn_amt IS NOT NULL)"
    )
    return lines.withColumn("parsed", extract_share_count("shrs_or_prn_amt")).select(
        "holding_id",
        "qtr",
        "cik",
        "ticker",
        raw_or_legacy(F.col("parsed"), "shares").alias("shares"),
        raw_or_legacy(ratio("market_value", "parsed"), "price").alias("price"),
        "market_value",
        raw_or_legacy(ratio("market_value", "total_value"), "weeight").alias("weight"),
        *extra_columns,
    )


def compute_file_digests(holdings: DataFrame) -> DataFrame:
    """Compute a per-file ``digest`` of the columns that ``clean`` reads, independent of row order."""
    hashed_columns = (
        "holding_id",
        "ticker",
        "market_value",
        "shrs_or_prn_amt",
        "shares",
        "price",
        "weeight",
    )
    row_hash = F.xxhash64(*hashed_columns, *map(F.isnull, hashed_columns))
    return holdings.groupBy(*FILE_KEYS).agg(
        F.xxhash64(F.count("*"), F.bit_xor(row_hash)).alias("digest")
    )


def find_unparsed_lines(holdings: DataFrame) -> DataFrame:
    """Return the lines whose non-null ``shrs_or_prn_amt`` cannot be parsed into a share count."""
    unparsed = holdings.filter(
        F.col("shrs_or_prn_amt").isNotNull()
        & extract_share_count("shrs_or_prn_amt").isNull()
    )
    return unparsed.select("holding_id", "qtr", "cik", "ticker", "shrs_or_prn_amt")


def get_last_line_per_ticker(
    lines: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order_by: str = "holding_id",
) -> DataFrame:
    """Return ``columns`` from the line with the highest ``order_by`` value for each group and ticker."""
    return lines.groupBy(*keys, "ticker").agg(
        *[F.expr(f"max_by({name}, {order_by}) AS {name}") for name in columns]
    )


def current_positions(holdings: DataFrame) -> DataFrame:
    """Return each filer's current positions: cik, ticker, market_value, total_value and weight.

    Lines without a ticker are included in the total. They collapse into one row with a null ticker and zero
    weight, so that a portfolio with only such lines still appears in per-portfolio results.
    """
    return _build_weighted_positions(
        with_file_totals(holdings, current_only=True), ["cik"]
    )


def quarterly_positions(holdings: DataFrame) -> DataFrame:
    """Like ``current_positions``, but for every quarter that a filer reported."""
    return _build_weighted_positions(with_file_totals(holdings), FILE_KEYS)


def _build_weighted_positions(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    positions = get_last_line_per_ticker(lines, keys, ["market_value", "total_value"])
    value = F.expr("IF(ticker IS NULL, NULL, market_value)")
    return positions.withColumns(
        {"market_value": value, "weight": null_as_zero(ratio(value, "total_value"))}
    )


def share_positions(holdings: DataFrame) -> DataFrame:
    """Return each filer's current positions with their cleaned shares (0 if unknown), price and weight."""
    lines = clean(holdings, current_only=True).filter("ticker IS NOT NULL")
    return get_last_line_per_ticker(
        lines, ["cik"], ["shares", "price", "weight"]
    ).withColumn("shares", null_as_zero("shares"))


def stored_positions(lines: DataFrame, order_by: str) -> DataFrame:
    """Return each filer's current positions with their ``qtr`` and stored weight (0 if missing).

    As in ``current_positions``, lines without a ticker collapse into one row with zero weight.
    """
    latest_quarters = lines.groupBy("cik").agg(F.max("qtr").alias("qtr"))
    positions = get_last_line_per_ticker(
        skew_aware_join(
            lines, latest_quarters, FILE_KEYS, spread_by=order_by, how="left_semi"
        ),
        FILE_KEYS,
        ["weight"],
        order_by,
    )
    return positions.withColumn(
        "weight", null_as_zero(F.expr("IF(ticker IS NULL, NULL, weight)"))
    )


def net_positions(holdings: DataFrame) -> DataFrame:
    """Sum the lines per file and ticker, returning both the net weight and the last line's weight."""
    netted = (
        with_file_totals(holdings)
        .filter("ticker IS NOT NULL")
        .groupBy("qtr", "cik", "ticker")
        .agg(
            F.expr("count(*) AS n_lines"),
            F.expr("coalesce(sum(market_value), 0) AS net_value"),
            F.expr("max_by(market_value, holding_id) AS last_value"),
            F.expr("max(total_value) AS total_value"),
        )
    )
    weights = {
        "net_weight": null_as_zero(ratio("net_value", "total_value")),
        "last_weight": null_as_zero(ratio("last_value", "total_value")),
    }
    return netted.withColumns(weights).drop("last_value", "total_value")


def with_total_value(
    positions: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Add ``total_value``, the per-portfolio sum of ``value_column``, to each position."""
    totals = positions.groupBy(*keys).agg(F.sum(value_column).alias("total_value"))
    return skew_aware_join(positions, totals, keys, spread_by="ticker", how="inner")


def estimate_ticker_holders(holdings: DataFrame) -> DataFrame:
    """Compute line count, total value and approximate distinct filers (about 1% error) per quarter and ticker."""
    sketch = F.hll_sketch_agg(F.xxhash64("cik"), lgConfigK=13)
    grouped = holdings.filter("ticker IS NOT NULL").groupBy("qtr", "ticker")
    return grouped.agg(
        F.count("*").alias("n_lines"),
        null_as_zero(F.sum(finite("market_value"))).alias("total_value"),
        F.hll_sketch_estimate(sketch).alias("holders_estimate"),
    )
