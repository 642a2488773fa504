"""Stress tests that revalue portfolios under price shock scenarios."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailmark.functions.numbers import finite, null_as_zero, ratio
from tailmark.operators.holdings import with_file_totals
from tailmark.operators.skew import skew_aware_join
from tailmark.runtime import checkpoint, get_parallelism


def get_latest_shocks(shocks: DataFrame) -> DataFrame:
    """Return the latest ``shock``, in percent, for each scenario and ticker, dropping zero or non-finite values."""
    latest = shocks.groupBy("scenario", "ticker").agg(
        F.max_by("impact_pct", "shock_id").alias("shock")
    )
    return latest.filter(finite("shock") != 0)


def revalue_holdings(holdings: DataFrame, shocks: DataFrame) -> DataFrame:
    """Revalue each filer's current holdings under every scenario, even if unaffected. A gain is a negative loss."""
    grouped = with_file_totals(holdings, current_only=True).groupBy("cik", "ticker")
    positions = checkpoint(
        grouped.agg(F.expr("sum(market_value) AS value"), F.expr("count(*) AS n_lines"))
    )
    impacts = skew_aware_join(
        positions, get_latest_shocks(shocks), ["ticker"], spread_by="cik", how="inner"
    ).groupBy("cik", "scenario")
    impacts = impacts.agg(
        F.expr("sum(value * shock / 100) AS gain"), F.expr("sum(n_lines) AS n_shocked")
    )

    # Cross join filers and scenarios by replicating the names to each hash bucket of filers, avoiding a collect.
    n_buckets = get_parallelism(positions.sparkSession)
    scenario_names = (
        shocks.select("scenario")
        .distinct()
        .withColumn("share", F.expr(f"explode(sequence(0, {n_buckets - 1}))"))
    )
    filers = positions.groupBy("cik").agg(F.expr("sum(value) AS total_value"))
    filer_scenarios = filers.withColumn(
        "share", F.expr(f"pmod(hash(cik), {n_buckets})")
    ).join(scenario_names, "share")
    outcomes = filer_scenarios.join(impacts, ["cik", "scenario"], "left")
    outcomes = outcomes.withColumns(
        {name: null_as_zero(name) for name in ("total_value", "gain", "n_shocked")}
    )
    return outcomes.select(
        "cik",
        "scenario",
        "total_value",
        F.expr("total_value + gain AS projected_value"),
        F.expr("0 - gain AS loss"),
        ratio(F.expr("100 * gain"), "total_value").alias("impact_pct"),
        "n_shocked",
    )


def summarize_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return each filer's worst and best scenarios and mean impact, breaking ties by ascending scenario name."""
    extremes = outcomes.groupBy("cik").agg(
        F.expr("min(struct(-loss AS gain, scenario)) AS worst"),
        F.expr("min(struct(loss, scenario)) AS best"),
        F.expr("avg(impact_pct) AS average_impact_pct"),
    )
    return extremes.selectExpr(
        "cik",
        "worst.scenario AS worst_scenario",
        "0 - worst.gain AS worst_loss",
        "best.scenario AS best_scenario",
        "0 - best.loss AS best_gain",
        "average_impact_pct",
    )
