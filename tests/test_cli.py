"""Tests for the command-line interface."""

import pytest

from tailmark import cli
from tailmark.plans.regime_models import DEFAULT_MARKOV
from tailmark.streaming.feed import Pace


def test_runs_job_with_options(spark, awkward, tmp_path):
    options = [
        "--data-dir",
        awkward,
        "--start-offset",
        "3",
        "--batch-size",
        "4",
        "--max-batches",
        "null",
    ]
    cli.main(["latest_filings", *options, "--result", f"{tmp_path}/result"])
    rows = sorted(
        spark.read.parquet(f"{tmp_path}/result").select("seq_no", "batch_no").collect()
    )
    assert len(rows) > 100 and rows == [
        (3 + index, index // 4) for index in range(len(rows))
    ]


def test_parses_text_json_and_python_object_options():
    args = cli.build_parser().parse_args(
        [
            "stream_trade_totals",
            "--landing",
            "s3a:a",
            "--output",
            "7",
            "--pace",
            '{"interval":"1 minute"}',
        ]
    )
    assert (args.landing, args.output, args.pace) == ("s3a:a", "7", Pace("1 minute"))
    model_ref = "tailmark.plans.regime_models:DEFAULT_MARKOV"
    assert (
        cli.build_parser()
        .parse_args(["hmm_decode", "--data-dir", "d", "--model", model_ref])
        .model
        is DEFAULT_MARKOV
    )


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for name in cli.discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert name in parser.format_help() and "--result" in capsys.readouterr().out
