"""Human-readable text reports, one per portfolio or market."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailmark.functions.json_text import (
    get_array_field,
    get_number_field,
    get_string_field,
)
from tailmark.functions.text import render_template, format_decimal, format_percent
from tailmark.operators.attribution import attribute, select_top_risk_positions
from tailmark.operators.scenarios import Scenarios
from tailmark.operators.var import DEFAULT_LEVEL, value_at_risk

_DAILY_REPORT_TEMPLATE = """Portfolio risk report for {portfolio}: {date}
Value at risk ({level}): {var}
Expected shortfall: {es}
Positions: {n_positions}
Tail dates: {n_tail}
Top risk drivers:
{corrected}
By ascending marginal VaR:
{literal}"""

_ANALYSIS_REPORT_TEMPLATE = """# Risk analysis of {portfolio}

{summary}

- Portfolio value: {portfolio_value}
- Value at risk: {currency_var} ({var_pct_of_value}% of value)
- Risk level: {risk_level}

## Insights
{insights}

## Risk drivers
{risks}

## Recommendations
{recommendations}"""

_REGIME_REPORT_TEMPLATE = """Regime report for market {series_id}

{regimes}"""

_REGIME_SECTION_TEMPLATE = """Regime {regime}: {label} ({share}% of dates, from {first_date} to {last_date})
  {description}
  Best Sharpe ratio: {best_factor}. Worst: {worst_factor}."""


def _format_list(
    items: Column, format_item: Callable[[Column], Column], separator: str = "\n"
) -> Column:
    return F.nullif(F.array_join(F.transform(items, format_item), separator), F.lit(""))


def _format_bullets(answer_col: str, path: str) -> Column:
    return _format_list(
        get_array_field(answer_col, path),
        lambda item: render_template("- {text}", text=get_string_field(item, "$")),
    )


def _extract_text_fields(item: Column, *keys: str) -> dict[str, Column]:
    return {key: get_string_field(item, f"$.{key}") for key in keys}


def build_daily_report(
    scenarios: Scenarios,
    report_date: str | None = None,
    level: float = DEFAULT_LEVEL,
    n_drivers: int = 5,
) -> DataFrame:
    """Return each portfolio's VaR, ES, counts and top risk drivers by both rankings, plus a text ``report``."""
    keys = scenarios.keys

    def collect_ranking(ranking: str) -> Column:
        entry = f"IF(ranking = '{ranking}', struct(place, ticker, marginal_var, removal_var), NULL)"
        return F.expr(f"sort_array(collect_list({entry})) AS {ranking}")

    def format_risk_driver(entry: Column) -> Column:
        template = "  %d. %-8s marginal VaR %.6e, gain on removal %.6e"
        return F.format_string(
            template, entry.place, entry.ticker, entry.marginal_var, entry.removal_var
        )

    top_positions = select_top_risk_positions(
        attribute(scenarios, [level]), n_drivers, keys
    )
    rankings = top_positions.groupBy(*keys).agg(
        collect_ranking("corrected"), collect_ranking("literal")
    )
    counts = scenarios.per_portfolio("count(ticker) AS n_positions")
    metrics = (
        value_at_risk(scenarios, [level])
        .join(counts, keys)
        .join(rankings, keys, "left")
    )
    report = render_template(
        _DAILY_REPORT_TEMPLATE,
        portfolio=F.concat_ws(" ", *keys),
        date=F.lit(report_date or "Latest"),
        level=F.lit(f"{100 * level:g}%"),
        var=format_percent("var", 4),
        es=format_percent("es", 4),
        corrected=_format_list(F.col("corrected"), format_risk_driver),
        literal=_format_list(F.col("literal"), format_risk_driver),
    )
    return metrics.select(
        *keys,
        F.expr("100 * var AS var_pct"),
        F.expr("100 * es AS es_pct"),
        "n_positions",
        "n_tail",
        F.expr("concat_ws(',', corrected.ticker) AS top_drivers"),
        F.expr("concat_ws(',', literal.ticker) AS top_drivers_literal"),
        report.alias("report"),
    )


def render_analysis_report(answer_col: str) -> Column:
    """Render an LLM risk analysis as Markdown, using the row's portfolio_value, currency_var and var_pct_of_value."""

    def format_risk_driver(item: Column) -> Column:
        risk_pct = format_decimal(get_number_field(item, "$.percentOfTotalRisk"), 1)
        return render_template(
            "- {asset}, {share}% of risk: {explanation}",
            share=risk_pct,
            **_extract_text_fields(item, "asset", "explanation"),
        )

    def format_recommendation(item: Column) -> Column:
        return render_template(
            "- [{priority}] {action}: {rationale}",
            **_extract_text_fields(item, "priority", "action", "rationale"),
        )

    report = render_template(
        _ANALYSIS_REPORT_TEMPLATE,
        portfolio=F.coalesce("portfolio_name", "cik"),
        summary=get_string_field(answer_col, "$.executiveSummary"),
        risk_level=get_string_field(answer_col, "$.interpretation.portfolioRiskLevel"),
        insights=_format_bullets(answer_col, "$.interpretation.keyInsights"),
        risks=_format_list(
            get_array_field(answer_col, "$.riskDrivers"), format_risk_driver
        ),
        recommendations=_format_list(
            get_array_field(answer_col, "$.recommendations"), format_recommendation
        ),
        **{
            name: format_decimal(name, 2)
            for name in ("portfolio_value", "currency_var", "var_pct_of_value")
        },
    )
    return F.when(F.isnotnull(answer_col), report)


def build_regime_report(
    occurrence: DataFrame, metrics: DataFrame, answers: DataFrame
) -> DataFrame:
    """Return one row per market with its regime ``labels`` and a ``report``, from the LLM's variant ``answer``."""

    def get_regime_field(name: str) -> Column:
        return get_string_field(
            "answer", F.format_string(f"$.regime_labels.regime_%d.{name}", "regime")
        )

    regime_keys = ["series_id", "regime"]
    label = render_template("{label}", label=get_regime_field("label"))
    extremes = metrics.groupBy(*regime_keys).agg(
        F.expr("max_by(factor, struct(sharpe, factor)) AS best_factor"),
        F.expr("min_by(factor, struct(sharpe, factor)) AS worst_factor"),
    )
    section = render_template(
        _REGIME_SECTION_TEMPLATE,
        label=label,
        share=format_decimal("pct_of_total", 1),
        description=get_regime_field("description"),
    )
    joined = occurrence.join(extremes, regime_keys, "left").join(answers, "series_id")
    markets = joined.groupBy("series_id", "status", "error").agg(
        F.sort_array(
            F.collect_list(
                F.struct("regime", label.alias("label"), section.alias("text"))
            )
        ).alias("regimes")
    )
    labels = F.array_join("regimes.label", ", ").alias("labels")
    report = render_template(
        _REGIME_REPORT_TEMPLATE, regimes=F.array_join("regimes.text", "\n\n")
    ).alias("report")
    return markets.select("series_id", "status", "error", labels, report)
