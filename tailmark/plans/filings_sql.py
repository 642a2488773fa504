"""SQL equivalents of the filing jobs."""

from tailmark.plans.shared_sql import REPORTS, finite_or_null, report_entries

_DATE_RANGE_FILTER = (
    "filed_at >= TIMESTAMP '2025-07-01' AND filed_at < TIMESTAMP '2025-12-01'"
)

FILING_COMPANY_LIST = f"""
WITH {REPORTS}
SELECT qtr, row_number() OVER (PARTITION BY qtr ORDER BY filed_at DESC, filing_id) - 1 AS seq_no,
       seq_no // 50 AS batch_no,
       filing_id, cik, company_name, company_name_long, ticker, link_to_txt, link_to_html, link_to_filing_details
FROM reports WHERE {_DATE_RANGE_FILTER}"""

MERGE_FILINGS_INTO_HOLDINGS = f"""
WITH {report_entries("DESC")},
merged AS (
  SELECT qtr, cik, NULL::BIGINT AS filing_id, ticker, market_value FROM holdings ANTI JOIN entries USING (qtr, cik)
  UNION ALL SELECT qtr, cik, filing_id, entry.ticker, entry.market_value FROM entries)
SELECT qtr, cik, CASE WHEN filing_id IS NULL THEN 'kept' WHEN was_stored THEN 'replaced' ELSE 'inserted' END AS outcome,
       filing_id, count(*) AS n_lines, count(DISTINCT ticker) AS n_tickers,
       coalesce(sum({finite_or_null("market_value")}), 0) AS total_value
FROM merged LEFT JOIN (SELECT DISTINCT qtr, cik, true AS was_stored FROM holdings) USING (qtr, cik) GROUP BY ALL"""

LATEST_FILINGS = f"""
WITH {REPORTS}
SELECT row_number() OVER (ORDER BY filed_at DESC, cik NULLS LAST, filing_id) - 1 AS seq_no,
       ((seq_no - 10) // 50)::INT AS batch_no, filing_id, cik, form_type, filed_at::DATE AS filed_date,
       coalesce(len(holdings), 0)::INT AS n_holdings
FROM (SELECT DISTINCT ON (filing_id) * FROM reports) QUALIFY seq_no BETWEEN 10 AND 109"""

NORMALIZE_REPORT_DATES = r"""
WITH periods AS (SELECT DISTINCT filing_id, trim(period_of_report, ' ') AS period FROM filings)
SELECT filing_id,
       CASE WHEN regexp_full_match(period, '\d{8}|\d{4}-\d\d-\d\d') AND NOT starts_with(period, '0000')
            THEN try_strptime(replace(period, '-', ''), '%Y%m%d')::DATE END AS report_date,
       report_date::VARCHAR AS iso_text, replace(iso_text, '-', '') AS compact_text
FROM periods"""
