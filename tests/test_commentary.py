"""Tests for language model calls and reply parsing. All models, replies, URLs and API keys are fake."""

import io
import json
import urllib.request

from pytest import approx, raises

from tailmark.functions import json_text
from tailmark.operators import prompts, replies
from tailmark.plans import commentary
from tailmark.sources import language_model
from tailmark.sources.language_model import CallPolicy, HttpChatModel, ask
from tests.rows import create_df, collect_as_dict

NO_BACKOFF_POLICY = CallPolicy(first_wait_seconds=0)


def make_echo_model():
    """Return a stub model that echoes the prompt's JSON template, but returns no JSON for CIK 17."""
    shape_label = prompts.SHAPE_LABEL

    def model(prompt: str) -> str:
        return (
            "I cannot say."
            if '"cik":"17"' in prompt
            else f"```json\n{prompt.split(shape_label)[1]}\n```"
        )

    return model


def test_failures_are_persisted_and_only_failed_requests_are_retried(spark, tmp_path):
    def unreliable_model(prompt: str) -> str:
        return {"good": '{"try": 1}', "cut": '```json {"try"', "prose": "No."}[prompt]

    requests_df = create_df(
        spark,
        "name string, prompt string",
        [(name, name) for name in ("good", "cut", "prose", "down")],
    )
    first_run = collect_as_dict(
        ask(requests_df, unreliable_model, str(tmp_path), NO_BACKOFF_POLICY),
        "name",
        "status",
        "reply_text",
    )
    assert first_run == {
        "good": ("ok", '{"try": 1}'),
        "cut": ("invalid", '```json {"try"'),
        "prose": ("no_json", "No."),
        "down": ("failed", None),
    }
    second_run = collect_as_dict(
        ask(requests_df, lambda prompt: '{"try": 2}', str(tmp_path)),
        "name",
        "json_text",
    )
    assert second_run == {
        **dict.fromkeys(first_run, '{"try": 2}'),
        "good": '{"try": 1}',
    }
    assert spark.read.parquet(str(tmp_path)).count() == 7


def test_interrupted_run_preserves_committed_replies(spark, tmp_path, monkeypatch):
    requests_df = spark.range(20).selectExpr("id", "string(id) AS prompt")
    allowed_writes = iter([language_model.write_table])
    with monkeypatch.context() as patch, raises(StopIteration):
        patch.setattr(
            language_model,
            "write_table",
            lambda *args, **options: next(allowed_writes)(*args, **options),
        )
        ask(
            requests_df,
            lambda prompt: '{"run": 1}',
            str(tmp_path),
            CallPolicy(calls_per_commit=10),
        )
    replies_by_id = collect_as_dict(
        ask(requests_df, lambda prompt: '{"run": 2}', str(tmp_path)), "id", "json_text"
    )
    assert len(replies_by_id) == 20 and set(replies_by_id.values()) == {
        '{"run": 1}',
        '{"run": 2}',
    }


def test_json_parsing_falls_back_to_python_only_when_spark_fails(spark, monkeypatch):
    native_cases = ['{"a": [1, 2.5e3, "\\u00e9}"]}', ' {"a": {}} ', "{}"]
    fallback_cases = [
        '{"a": 1, "a": 2}',
        '{"a": 1,}',
        '{"a": 1} x',
        '{"a": 1}]',
        "{}, 5",
        "{'a': 1}",
        '{"a": NaN}',
        "[{}]",
    ]
    texts_df = create_df(spark, "text string", zip(native_cases + fallback_cases))
    errors = collect_as_dict(
        texts_df.withColumn("error", json_text.json_error("text")), "text", "error"
    )
    assert {text for text, error in errors.items() if error is None} == {
        *native_cases,
        fallback_cases[0],
    }
    monkeypatch.setattr(
        json_text, "_parse_object", lambda text: ({"by": "Python"}, None)
    )
    parser_col = json_text.get_string_field(json_text.parse_json_object("text"), "$.by")
    assert {
        text
        for text, parser in collect_as_dict(
            texts_df.withColumn("by", parser_col), "text", "by"
        ).items()
        if parser
    } == set(fallback_cases)


def test_failed_call_is_retried():
    divisors = iter([0, 0, 4])
    assert NO_BACKOFF_POLICY.call(
        lambda prompt: f"{prompt} {8 // next(divisors)}", "answer"
    ) == ("answer 2", None)


def test_http_model_posts_chat_messages(monkeypatch):
    def fake_urlopen(request, timeout):
        payload = json.loads(request.data)
        text = f"{request.get_header('X-key')} {payload['model']} {payload['messages'][0]['content']}"
        return io.BytesIO(json.dumps({"content": [{"text": text}]}).encode())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    model = HttpChatModel(
        "https://models.invalid/chat",
        "small",
        ("content", 0, "text"),
        {"X-key": "made-up"},
    )
    assert model("hello") == "made-up small hello"
    assert "made-up" not in repr(model)


def test_risk_findings_handle_duplicate_keys_escapes_and_extreme_values(spark):
    texts = [
        '{"riskDrivers": [], '
        '"riskDrivers": [{"asset": "A", "asset": "\\u00e9\\n", "contribution": 1, "contribution": 2}]}',
        '{"riskDrivers": [{"asset": "B", "contribution": 1e999, "percentOfTotalRisk": '
        + "9" * 5000
        + "}]}",
        '{"riskDrivers": ' + "[" * 100_000 + "}",
    ]
    schema = "reply_id bigint, cik string, reply_kind string, reply_text string"
    findings_df = replies.extract_risk_findings(
        create_df(
            spark,
            schema,
            [(i, "1", "risk_analysis", text) for i, text in enumerate(texts)],
        )
    )
    assert collect_as_dict(findings_df, "reply_id", "subject", "contribution") == {
        0: ("é\n", 2.0),
        1: ("B", None),
    }


def test_risk_commentary_sends_metrics_and_retains_failures(spark, awkward, tmp_path):
    result = collect_as_dict(
        commentary.risk_commentary(spark, awkward, make_echo_model(), str(tmp_path)),
        "cik",
        "status",
        "report",
    )
    assert result.pop("17") == ("no_json", None)
    assert all(
        status == "ok" and "## Risk drivers\n- ticker, 0.0% of risk" in report
        for status, report in result.values()
    )
    for (prompt,) in (
        spark.read.parquet(f"{tmp_path}/replies").select("prompt").collect()
    ):
        facts = json.loads(prompt.splitlines()[1].removeprefix(prompts.FACTS_LABEL))
        magnitudes = [
            abs(position["incremental_var"]) for position in facts["positions"]
        ]
        assert len(magnitudes) == min(
            facts["n_positions"], 10
        ) and magnitudes == sorted(magnitudes, reverse=True)
        assert (
            facts["es"] <= facts["var"]
            and len(magnitudes) + facts["n_others"] == facts["n_positions"]
        )
        contributions = [
            position["incremental_var"] for position in facts["positions"]
        ] + [facts["others_incremental_var"]]
        assert sum(contributions) == approx(
            facts["var"], abs=1e-4 * max(map(abs, contributions))
        )
    assert result.keys() | {"17"} == {
        row.cik for row in spark.read.parquet(f"{awkward}/holdings.parquet").collect()
    }


def test_trade_advice_returns_one_row_per_proposal(spark, awkward):
    advice_df = commentary.trade_advice(spark, awkward, make_echo_model())
    answered, unanswered = (
        collect_as_dict(
            advice_df.filter(f"cik = '{cik}'"), "reply_kind", "place", "subject"
        )
        for cik in ("42", "17")
    )
    assert answered == {
        "trades": (1, "ticker"),
        "rebalance": (1, "ticker"),
        "hedges": (1, "text"),
    }
    assert unanswered == dict.fromkeys(answered, (0, None))


def test_regime_reports_include_labeled_and_unlabeled_regimes(spark, awkward):
    model = make_echo_model()
    reports = commentary.regime_interpretation(
        spark, awkward, model, detector="kmeans", n_regimes=2
    ).collect()
    assert len(reports) == 4
    assert all(
        row.labels == "text, n/a"
        and "Regime 0: text (" in row.report
        and "Best Sharpe ratio: " in row.report
        for row in reports
    )


def test_risk_question_and_trade_commentary_return_model_replies(spark, awkward):
    model = make_echo_model()
    assert (
        collect_as_dict(
            commentary.risk_question(spark, awkward, model, "Why?"), "cik", "answer"
        )["42"]
        == "text"
    )
    assert (
        collect_as_dict(
            commentary.trade_commentary(spark, awkward, model), "cik", "explanation"
        )["42"]
        == "text"
    )
