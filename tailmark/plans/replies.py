"""Jobs that parse stored LLM replies into tables."""

from pyspark.sql import DataFrame, SparkSession

from tailmark.operators import replies
from tailmark.runtime import checkpoint, resolve_output_dir
from tailmark.sources.files import write_table
from tailmark.sources.tables import read_table, read_tables


def extract_reply_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract and validate the JSON in each stored reply. Failed replies are written with their raw text and error."""
    replies_df = (
        read_table(spark, data_dir, "model_replies")
        .select("reply_id", "reply_kind", "reply_text")
        .distinct()
    )
    parsed_df = replies.with_extracted_json(replies_df).selectExpr(
        "* EXCEPT (reply_text)", "IF(status = 'ok', NULL, reply_text) AS raw_text"
    )
    parsed_df = checkpoint(parsed_df)
    write_table(
        parsed_df.filter("status <> 'ok'").drop("json_text"),
        f"{resolve_output_dir(spark, output)}/failed_replies",
    )
    return parsed_df.drop("raw_text")


def reply_risk_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three risk drivers and all critical or high-priority recommendations per stored risk analysis."""
    return replies.extract_risk_findings(read_table(spark, data_dir, "model_replies"))


def reply_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trades recommended in stored replies, flagging whether the portfolio holds each ticker."""
    replies_df, holdings_df = read_tables(spark, data_dir, "model_replies", "holdings")
    return replies.with_held_flag(
        replies.extract_recommended_trades(replies_df), holdings_df
    )


def reply_stress_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scenario in the stored stress test replies, with its first affected assets and potential loss."""
    return replies.compute_stress_losses(
        *read_tables(spark, data_dir, "model_replies", "holdings")
    )
