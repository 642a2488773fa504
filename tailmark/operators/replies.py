"""Parse stored LLM replies into tables. Numbers in the replies are model-reported and unverified."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailmark.functions.json_text import (
    extract_json_candidate,
    json_error,
    parse_json_object,
    get_array_field,
    get_number_field,
    get_string_field,
)
from tailmark.operators.holdings import with_file_totals, compute_portfolio_values
from tailmark.operators.skew import skew_aware_join

# Number of items a summary shows from each list in a reply, and the priorities treated as urgent.
HEADLINE_COUNT = 3
URGENT_PRIORITIES = ("Critical", "High")


def with_extracted_json(replies: DataFrame) -> DataFrame:
    """Add the parse ``status`` of ``reply_text`` (ok, invalid or no_json), ``json_text`` and any ``parse_error``."""
    extracted = replies.withColumn("json_text", extract_json_candidate("reply_text"))
    validated = extracted.withColumn("parse_error", json_error("json_text"))
    return validated.selectExpr(
        *replies.columns,
        "CASE WHEN json_text IS NULL THEN 'no_json' WHEN parse_error IS NULL THEN 'ok' ELSE 'invalid' END AS status",
        "IF(parse_error IS NULL, json_text, NULL) AS json_text",
        "parse_error",
    )


def _answers(replies: DataFrame, kind: str) -> DataFrame:
    """Deduplicate replies of the given kind and parse each JSON object into the variant ``answer`` (null if absent)."""
    deduplicated = (
        replies.filter(F.col("reply_kind") == kind)
        .select("reply_id", "cik", "reply_text")
        .distinct()
    )
    extracted = deduplicated.withColumn(
        "json_text", extract_json_candidate("reply_text")
    )
    return extracted.select(
        "reply_id", "cik", parse_json_object("json_text").alias("answer")
    )


def extract_risk_findings(replies: DataFrame) -> DataFrame:
    """Extract the first ``HEADLINE_COUNT`` risk drivers and all urgent recommendations from each risk analysis."""
    risk_drivers = F.slice(
        get_array_field("answer", "$.riskDrivers"), 1, HEADLINE_COUNT
    )
    recommendations = get_array_field("answer", "$.recommendations")
    stacked = F.stack(
        F.lit(2),
        F.lit("driver"),
        risk_drivers,
        F.lit("recommendation"),
        recommendations,
    )
    items = (
        _answers(replies, "risk_analysis")
        .select("reply_id", "cik", stacked.alias("finding", "items"))
        .select("*", F.posexplode("items").alias("slot", "item"))
    )
    is_recommendation = F.col("finding") == "recommendation"

    def get_finding_field(driver_path: str, recommendation_path: str) -> Column:
        return F.when(
            is_recommendation, get_string_field("item", recommendation_path)
        ).otherwise(get_string_field("item", driver_path))

    findings = items.select(
        "reply_id",
        "finding",
        F.expr("slot + 1 AS place"),
        "cik",
        get_finding_field("$.asset", "$.action").alias("subject"),
        get_finding_field("$.concern", "$.priority").alias("severity"),
        F.when(~is_recommendation, get_number_field("item", "$.contribution")).alias(
            "contribution"
        ),
        F.when(
            ~is_recommendation, get_number_field("item", "$.percentOfTotalRisk")
        ).alias("pct_of_total_risk"),
        F.when(is_recommendation, get_string_field("item", "$.expectedImpact")).alias(
            "expected_impact"
        ),
    )
    return findings.filter(
        ~is_recommendation | F.col("severity").isin(*URGENT_PRIORITIES)
    )


def extract_recommended_trades(replies: DataFrame) -> DataFrame:
    """Return one row per recommended trade, numbered by its position in the reply."""
    trades = F.posexplode(get_array_field("answer", "$.trades")).alias("slot", "item")
    fields = [
        get_string_field("item", f"$.{name}").alias(name)
        for name in ("ticker", "trade", "action_type", "priority")
    ]
    items = _answers(replies, "trades").select("reply_id", "cik", trades)
    return items.select(
        "reply_id",
        F.expr("slot + 1 AS place"),
        "cik",
        *fields,
        F.expr(f"slot < {HEADLINE_COUNT} AS is_headline"),
    )


def with_held_flag(recommendations: DataFrame, holdings: DataFrame) -> DataFrame:
    """Add ``is_held``, which is true if the ticker is in the filer's current holdings file."""
    held_tickers = (
        with_file_totals(holdings, current_only=True)
        .selectExpr("cik", "ticker", "true AS is_held")
        .distinct()
    )
    flagged = skew_aware_join(
        recommendations,
        held_tickers,
        ["cik", "ticker"],
        spread_by="reply_id",
        costly=True,
    )
    return flagged.selectExpr(
        *recommendations.columns, "coalesce(is_held, false) AS is_held"
    )


def compute_stress_losses(replies: DataFrame, holdings: DataFrame) -> DataFrame:
    """Compute each proposed scenario's loss from the current portfolio value and list its first affected assets."""
    joined = skew_aware_join(
        _answers(replies, "stress"),
        compute_portfolio_values(holdings),
        ["cik"],
        spread_by="reply_id",
        costly=True,
    )
    scenarios = joined.select(
        "*",
        F.posexplode(get_array_field("answer", "$.scenarios")).alias("slot", "item"),
    )
    projected_value = get_number_field("item", "$.projectedValue")
    assets = F.posexplode_outer(
        F.slice(get_array_field("item", "$.affectedAssets"), 1, HEADLINE_COUNT)
    )
    return scenarios.select("*", assets.alias("asset_slot", "asset")).select(
        "reply_id",
        F.expr("slot + 1 AS scenario_no"),
        F.expr("coalesce(asset_slot + 1, 0) AS asset_no"),
        "cik",
        get_string_field("item", "$.name").alias("scenario"),
        projected_value.alias("projected_value"),
        (F.col("total_value") - projected_value).alias("potential_loss"),
        get_string_field("asset", "$.asset").alias("asset"),
        get_number_field("asset", "$.impact").alias("asset_impact"),
    )
