"""Build LLM prompts from computed risk metrics, one per portfolio or market.

A prompt contains task instructions, the facts as single-line JSON, and the reply schema. Facts are summaries and
top-N lists, so prompts stay short regardless of portfolio size.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FACTS_LABEL = "Facts: "
SHAPE_LABEL = "Reply with a single JSON object in this shape: "

_SIGN_CONVENTIONS = (
    "var and es are one-day returns, negative for a loss. removal_var is how much var improves without a "
    "position, and incremental_var is the position's part of var. others_ figures total the unnamed positions."
)

TASK_INSTRUCTIONS = {
    "risk_analysis": f"Explain where this portfolio's risk comes from and what would lower it. {_SIGN_CONVENTIONS}",
    "trades": f"Propose at most max_trades trades among the positions that serve the objective. {_SIGN_CONVENTIONS}",
    "rebalance": f"Propose new sizes for the positions that would bring var to target_var. {_SIGN_CONVENTIONS}",
    "hedges": f"Propose hedges for the positions, costing at most max_hedge_cost of the portfolio. {_SIGN_CONVENTIONS}",
    "question": f"Answer the question about this portfolio from the facts alone. {_SIGN_CONVENTIONS}",
    "comparison": "Say whether the trades made this portfolio safer. var and es are negative for a loss.",
    "regime": "Give each of this market's regimes a short name, and describe how the factors behave in it.",
}

# The expected JSON structure for each kind of stored reply.
REPLY_SCHEMAS = {
    "risk_analysis": {
        "interpretation": {
            "portfolioRiskLevel": "Low|Medium|High|Very High",
            "keyInsights": ["text"],
        },
        "riskDrivers": [
            {
                "asset": "ticker",
                "contribution": 0,
                "percentOfTotalRisk": 0,
                "explanation": "text",
                "concern": "text",
            }
        ],
        "recommendations": [
            {
                "priority": "Critical|High|Medium|Low",
                "action": "text",
                "expectedImpact": "text",
                "rationale": "text",
                "implementation": "text",
            }
        ],
        "executiveSummary": "text",
    },
    "trades": {
        "trades": [
            {
                "ticker": "ticker",
                "trade": "sell|buy|reduce",
                "action_type": "reduce_concentration|exit_tail_risk|rebalance|hedge",
                "reasoning": "text",
                "expected_var_impact": "text",
                "priority": "high|medium|low",
            }
        ],
        "summary": "text",
    },
    "rebalance": {
        "rebalancing_trades": [
            {
                "ticker": "ticker",
                "current_size": 0,
                "recommended_size": 0,
                "change_percentage": "text",
                "rationale": "text",
            }
        ]
    },
    "hedges": {
        "hedges": [
            {
                "instrument": "text",
                "target_positions": ["ticker"],
                "estimated_cost": "text",
                "rationale": "text",
            }
        ]
    },
    "question": {"answer": "text"},
    "comparison": {
        "verdict": "improvement|deterioration|unchanged",
        "explanation": "text",
    },
    "regime": {"regime_labels": {"regime_0": {"label": "text", "description": "text"}}},
}

TRADE_OBJECTIVES = (
    "reduce_var",
    "reduce_tail_risk",
    "reduce_concentration",
    "diversify",
)


def _facts_struct(df: DataFrame, columns: Sequence[str]) -> Column:
    """Build a struct of ``columns``, rounding doubles to six significant digits to keep prompts reproducible."""
    doubles = {name for name, dtype in df.dtypes if dtype == "double"}
    fields = (
        (
            f"try_cast(format_string('%.5e', {name}) AS double) AS {name}"
            if name in doubles
            else name
        )
        for name in columns
    )
    return F.expr(f"struct({', '.join(fields)})")


def collect_sorted_list(
    df: DataFrame,
    keys: Sequence[str],
    output_column: str,
    fields: Sequence[str],
    shared_columns: Sequence[str] = (),
) -> DataFrame:
    """Collect ``fields`` into one struct array per key, sorted by the first field, and retain ``shared_columns``."""
    sorted_list = F.sort_array(F.collect_list(_facts_struct(df, fields))).alias(
        output_column
    )
    return df.groupBy(*keys).agg(
        *[F.max(column).alias(column) for column in shared_columns], sorted_list
    )


def build_requests(
    facts: DataFrame, keep: Sequence[str], kind: str, **settings
) -> DataFrame:
    """Return the ``keep`` columns, ``reply_kind`` and a ``prompt`` embedding all columns and ``settings`` as facts."""
    facts = facts.withColumns({name: F.lit(value) for name, value in settings.items()})
    prefix = f"{TASK_INSTRUCTIONS[kind]}\n{FACTS_LABEL}"
    suffix = f"\n{SHAPE_LABEL}{json.dumps(REPLY_SCHEMAS[kind])}"
    prompt = F.concat(
        F.lit(prefix), F.to_json(_facts_struct(facts, facts.columns)), F.lit(suffix)
    )
    return facts.select(*keep, F.lit(kind).alias("reply_kind"), prompt.alias("prompt"))
