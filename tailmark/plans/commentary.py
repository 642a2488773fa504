"""Jobs that generate commentary on computed risk metrics using a hosted LLM.

Each job calls the given ``model``, appends every response to ``output/replies`` and returns the parsed responses.
Rows for failed requests and responses without usable JSON are retained, with their ``status`` and ``error``.
Rule-based fields are computed in Spark and returned regardless of the model's response.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailmark.functions.json_text import (
    parse_json_object,
    get_array_field,
    get_string_field,
)
from tailmark.functions.numbers import null_as_zero, ratio
from tailmark.functions.text import normalize_cik
from tailmark.operators import attribution, prompts, reports
from tailmark.operators.environment import portfolio_names
from tailmark.operators.regimes.statistics import format_metrics
from tailmark.operators.skew import top_rows
from tailmark.operators.var import DEFAULT_LEVEL, with_currency_var
from tailmark.plans.regime_analysis import factor_regimes
from tailmark.plans.var import load_current_scenarios
from tailmark.plans.what_if import trade_comparison
from tailmark.runtime import checkpoint, resolve_output_dir
from tailmark.sources.files import write_and_read_back
from tailmark.sources.language_model import CallPolicy, LanguageModel, ask
from tailmark.sources.tables import read_table

# Maximum number of positions listed in a prompt. Risk profiles aggregate the remaining positions into totals.
N_RISK_POSITIONS = 10
N_LARGEST_POSITIONS = 20
N_HEDGED_POSITIONS = 5

_VAR_LEVEL = """CASE WHEN var_pct_of_value > 4 THEN 'Very High' WHEN var_pct_of_value > 2 THEN 'High'
    WHEN var_pct_of_value > 1 THEN 'Medium' WHEN var_pct_of_value <= 1 THEN 'Low' END"""
_VAR_VERDICT = """CASE WHEN var_change > 0 THEN 'improvement' WHEN var_change < 0 THEN 'deterioration'
    WHEN var_change = 0 THEN 'unchanged' END"""


def _answers(
    requests: DataFrame, model: LanguageModel, output: str, policy: CallPolicy
) -> DataFrame:
    return ask(requests, model, f"{output}/replies", policy).withColumn(
        "answer", parse_json_object("json_text")
    )


def _compute_attribution(spark: SparkSession, data_dir: str, level: float) -> DataFrame:
    return checkpoint(
        attribution.attribute(load_current_scenarios(spark, data_dir), [level])
    )


def _build_risk_facts(spark: SparkSession, data_dir: str, level: float) -> DataFrame:
    """Return one row per portfolio with its name, value, VaR profile, top risk drivers and totals for the rest."""
    attribution_df = checkpoint(
        attribution.attribute_lines(load_current_scenarios(spark, data_dir), [level])
    )
    positions = attribution_df.filter("ticker IS NOT NULL")
    positions = positions.withColumn(
        "pct_of_total_risk", ratio(100 * F.col("incremental_var"), "var")
    )
    removal_var_expr = "IF(ticker IS NULL, NULL, removal_var)"
    profiles = attribution_df.groupBy("cik", "ci").agg(
        null_as_zero(F.max("total_value")).alias("portfolio_value"),
        F.count("ticker").alias("n_positions"),
        *[F.max(name).alias(name) for name in ("var", "es", "n_tail")],
        *[
            F.expr(f"{statistic}({removal_var_expr}) AS {statistic}_removal_var")
            for statistic in ("mean", "min", "max")
        ],
    )
    top_drivers = checkpoint(
        top_rows(
            positions,
            ["cik"],
            [F.abs("incremental_var").desc(), "ticker"],
            N_RISK_POSITIONS,
        )
    )
    sum_cols = ["market_value", "incremental_var", "pct_of_total_risk"]
    driver_lists = prompts.collect_sorted_list(
        top_drivers, ["cik"], "positions", ["place", "ticker", *sum_cols, "removal_var"]
    )
    others = positions.join(top_drivers, ["cik", "ticker"], "left_anti").groupBy("cik")
    others = others.agg(
        F.count("*").alias("n_others"),
        *[F.sum(name).alias(f"others_{name}") for name in sum_cols],
    )
    names = portfolio_names(
        read_table(spark, data_dir, "portfolios")
    ).withColumnRenamed("cik", "filer")
    facts = (
        with_currency_var(profiles)
        .join(driver_lists, "cik", "left")
        .join(others, "cik", "left")
    )
    facts = facts.withColumn("positions", F.coalesce("positions", F.array())).fillna(
        0, others.drop("cik").columns
    )
    facts = facts.withColumns(
        {
            "var_level": F.expr(_VAR_LEVEL),
            "top_ticker": F.expr("get(positions, 0).ticker"),
        }
    )
    return facts.join(names, normalize_cik("cik") == F.col("filer"), "left").drop(
        "filer"
    )


def risk_commentary(
    spark: SparkSession,
    data_dir: str,
    model: LanguageModel,
    output: str | None = None,
    level: float = DEFAULT_LEVEL,
    policy: CallPolicy = CallPolicy(),
) -> DataFrame:
    """Prompt the model to analyse each portfolio's VaR profile and risk drivers, and write the result as a report."""
    output = resolve_output_dir(spark, output)
    passthrough_cols = [
        "cik",
        "portfolio_name",
        "portfolio_value",
        "currency_var",
        "var_pct_of_value",
    ]
    passthrough_cols += ["n_positions", "var_level", "top_ticker"]
    requests = prompts.build_requests(
        _build_risk_facts(spark, data_dir, level), passthrough_cols, "risk_analysis"
    )
    commentary = _answers(requests, model, output, policy).select(
        *passthrough_cols,
        "status",
        "error",
        get_string_field("answer", "$.interpretation.portfolioRiskLevel").alias(
            "risk_level"
        ),
        get_string_field("answer", "$.executiveSummary").alias("summary"),
        reports.render_analysis_report("answer").alias("report"),
        "reply_text",
    )
    return write_and_read_back(commentary, f"{output}/risk_commentary")


def risk_question(
    spark: SparkSession,
    data_dir: str,
    model: LanguageModel,
    question: str,
    output: str | None = None,
    level: float = DEFAULT_LEVEL,
    policy: CallPolicy = CallPolicy(),
) -> DataFrame:
    """Ask the model the same question about every portfolio's risk."""
    passthrough_cols = ["cik", "var", "es", "var_level", "top_ticker"]
    requests = prompts.build_requests(
        _build_risk_facts(spark, data_dir, level),
        passthrough_cols,
        "question",
        question=question,
    )
    responses = _answers(requests, model, resolve_output_dir(spark, output), policy)
    return responses.select(
        *passthrough_cols,
        "status",
        "error",
        get_string_field("answer", "$.answer").alias("answer"),
    )


def trade_advice(
    spark: SparkSession,
    data_dir: str,
    model: LanguageModel,
    output: str | None = None,
    objective: str = "reduce_var",
    max_trades: int = 10,
    reduction: float = 0.2,
    max_hedge_cost: float = 0.01,
    level: float = DEFAULT_LEVEL,
    policy: CallPolicy = CallPolicy(),
) -> DataFrame:
    """Request trade, rebalancing and hedge proposals for each portfolio's candidates, and write one row per proposal.

    A response with no proposals produces a single row with ``place`` set to 0.
    """
    if objective not in prompts.TRADE_OBJECTIVES:
        raise ValueError(
            f"Unknown objective {objective!r}; choose from {', '.join(prompts.TRADE_OBJECTIVES)}."
        )
    output = resolve_output_dir(spark, output)
    attribution_df = _compute_attribution(spark, data_dir, level)

    def build_advice_requests(
        kind: str, candidates: DataFrame, *portfolio_cols: str, **settings
    ) -> DataFrame:
        fields = ["place", "ticker", "market_value", "removal_var", "tail_contribution"]
        facts = prompts.collect_sorted_list(
            candidates,
            ["cik"],
            "positions",
            fields,
            ["ci", "var", "es", "total_value", *portfolio_cols],
        )
        facts = facts.withColumn(
            "sell_tickers",
            F.expr("filter(positions, held -> held.removal_var > 0).ticker"),
        )
        return prompts.build_requests(
            facts, ["cik", "var", "es", "sell_tickers"], kind, **settings
        )

    top_positions = attribution.select_top_risk_positions(
        attribution_df, max_trades
    ).filter("ranking = 'corrected'")
    hedge_candidates = attribution.select_hedge_candidates(
        attribution_df, N_HEDGED_POSITIONS
    ).filter("ranking = 'corrected'")
    requests = (
        build_advice_requests(
            "trades",
            top_positions,
            objective=objective,
            max_trades=max_trades,
            target_reduction=reduction,
        )
        .union(
            build_advice_requests(
                "rebalance",
                attribution.select_largest_longs(
                    attribution_df, N_LARGEST_POSITIONS, reduction
                ),
                "target_var",
            )
        )
        .union(
            build_advice_requests(
                "hedges", hedge_candidates, max_hedge_cost=max_hedge_cost
            )
        )
    )

    def coalesce_fields(*names: str) -> Column:
        return F.coalesce(*[get_string_field("item", f"$.{name}") for name in names])

    proposal_array = F.coalesce(
        *[
            get_array_field("answer", f"$.{name}")
            for name in ("trades", "rebalancing_trades", "hedges")
        ]
    )
    proposals = _answers(requests, model, output, policy).select(
        "*", F.posexplode_outer(proposal_array).alias("slot", "item")
    )
    advice = proposals.select(
        "cik",
        "reply_kind",
        F.expr("coalesce(slot + 1, 0) AS place"),
        "var",
        "es",
        F.array_join("sell_tickers", ",").alias("sell_tickers"),
        "status",
        "error",
        coalesce_fields("ticker", "instrument").alias("subject"),
        coalesce_fields("trade", "change_percentage", "estimated_cost").alias(
            "proposal"
        ),
        coalesce_fields("reasoning", "rationale").alias("rationale"),
    )
    return write_and_read_back(advice, f"{output}/trade_advice")


def trade_commentary(
    spark: SparkSession,
    data_dir: str,
    model: LanguageModel,
    output: str | None = None,
    level: float = DEFAULT_LEVEL,
    policy: CallPolicy = CallPolicy(),
) -> DataFrame:
    """Prompt the model to explain how each filer's trades changed its VaR."""
    facts = trade_comparison(spark, data_dir, level).withColumn(
        "var_verdict", F.expr(_VAR_VERDICT)
    )
    passthrough_cols = [
        "cik",
        "baseline_var",
        "scenario_var",
        "var_change",
        "var_verdict",
    ]
    requests = prompts.build_requests(facts, passthrough_cols, "comparison")
    text_cols = [
        get_string_field("answer", f"$.{name}").alias(name)
        for name in ("verdict", "explanation")
    ]
    responses = _answers(requests, model, resolve_output_dir(spark, output), policy)
    return responses.select(*passthrough_cols, "status", "error", *text_cols)


def regime_interpretation(
    spark: SparkSession,
    data_dir: str,
    model: LanguageModel,
    output: str | None = None,
    detector: str = "hmm",
    n_regimes: int = 3,
    policy: CallPolicy = CallPolicy(),
) -> DataFrame:
    """Detect each market's regimes, prompt the model to label and explain them, and write a report per market."""
    output = resolve_output_dir(spark, output)
    analysis = factor_regimes(spark, data_dir, detector, n_regimes)
    regime_keys = ["series_id", "regime"]
    metrics = format_metrics(analysis.metrics)
    occurrence = checkpoint(analysis.occurrence)
    performance = prompts.collect_sorted_list(
        metrics, regime_keys, "factors", metrics.drop(*regime_keys).columns
    )
    risk_on_regimes = analysis.metrics.filter(
        "factor = 'Mkt-RF' AND nanvl(sharpe, 0) > 0"
    ).select(*regime_keys)
    stances = occurrence.join(
        risk_on_regimes.withColumn("stance", F.lit("Risk-on")), regime_keys, "left"
    )
    stances = checkpoint(stances.fillna({"stance": "Risk-off"}))
    profiles = stances.join(performance, regime_keys, "left")
    facts = prompts.collect_sorted_list(
        profiles, ["series_id"], "regimes", profiles.drop("series_id").columns
    )
    responses = _answers(
        prompts.build_requests(facts, ["series_id"], "regime"), model, output, policy
    )
    stances_by_series = prompts.collect_sorted_list(
        stances, ["series_id"], "regimes", ["regime", "stance"]
    )
    stances_by_series = stances_by_series.select(
        "series_id", F.array_join("regimes.stance", ", ").alias("stances")
    )
    regime_reports = reports.build_regime_report(
        occurrence, analysis.metrics, responses
    ).join(stances_by_series, "series_id")
    return write_and_read_back(regime_reports, f"{output}/regime_reports")
