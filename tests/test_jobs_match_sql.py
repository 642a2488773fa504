"""Check that every job that reads the input tables and has reference SQL returns the same rows as that SQL."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from tailmark.cli import discover_jobs
from tailmark.plans import attribution, attribution_sql, replies, replies_sql
from tests.comparison import assert_same_rows, run_sql


def get_reference_sql(job) -> str | None:
    sql_module = f"{job.__module__}_sql"
    reads_tables = list(inspect.signature(job).parameters)[1] == "data_dir"
    return (
        getattr(import_module(sql_module), job.__name__.upper(), None)
        if reads_tables and find_spec(sql_module)
        else None
    )


JOBS = {name: job for name, job in discover_jobs().items() if get_reference_sql(job)}


@pytest.fixture(scope="module")
def running(spark, awkward, request):
    """Run the selected jobs in a thread pool, since a single job on small tables leaves most cores idle."""
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "running" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda job: job(spark, awkward).toArrow(), JOBS[name])
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


def test_reference_sql_coverage_does_not_regress():
    assert len(JOBS) >= 74


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_on_edge_case_tables(running, awkward, name):
    expected = run_sql(get_reference_sql(JOBS[name]), awkward)
    assert expected.num_rows
    assert_same_rows(running[name].result(), expected)


@pytest.mark.parametrize(
    "name", ["var_attribution", "style_portfolio_risk", "format_regime_metrics"]
)
def test_job_matches_sql_on_sample_tables(spark, sample, name):
    assert_same_rows(
        JOBS[name](spark, sample), run_sql(get_reference_sql(JOBS[name]), sample)
    )


@pytest.mark.parametrize(
    "name", ["pre_trade_var", "assemble_environment", "stress_impact"]
)
def test_job_matches_sql_without_auto_broadcast_in_non_default_time_zone(
    spark, awkward, session_options, name
):
    options = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    with session_options(options):
        assert_same_rows(
            JOBS[name](spark, awkward), run_sql(get_reference_sql(JOBS[name]), awkward)
        )


def test_daily_risk_report_matches_sql(spark, awkward):
    reports_df = attribution.daily_risk_report(spark, awkward)
    assert_same_rows(
        reports_df.drop("report"), run_sql(attribution_sql.DAILY_RISK_FIGURES, awkward)
    )
    assert reports_df.filter(
        "report IS NULL OR NOT contains(report, 'Latest')"
    ).isEmpty()


def test_extract_reply_json_matches_sql_and_quarantines_failures(
    spark, awkward, tmp_path
):
    parsed_df = replies.extract_reply_json(spark, awkward, str(tmp_path))
    assert_same_rows(
        parsed_df.drop("parse_error"), run_sql(replies_sql.REPLY_JSON, awkward)
    )
    assert parsed_df.filter("(status = 'ok') <> (parse_error IS NULL)").isEmpty()
    base_query = f"SELECT DISTINCT reply_id, reply_text AS raw_text FROM model_replies JOIN ({replies_sql.REPLY_JSON})"
    quarantined_df = spark.read.parquet(f"{tmp_path}/failed_replies").select(
        "reply_id", "raw_text"
    )
    assert_same_rows(
        quarantined_df,
        run_sql(f"{base_query} USING (reply_id) WHERE status <> 'ok'", awkward),
    )
