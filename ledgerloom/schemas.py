"""Declared schemas of the input tables and the accounting field codes."""

from __future__ import annotations

from pyspark.sql import types as T

# Standard accounting field codes held by the filing store, in store order:
# total assets, total liabilities, current liabilities, noncurrent
# liabilities, total equity, common equity, preferred stock, non-controlling
# interest, sales, cost of goods sold, gross profit, pretax income, income
# taxes, income before extraordinary items, extraordinary and discontinued
# items, net income, operating income after depreciation, depreciation and
# amortization, operating income before depreciation, long-term debt and its
# base, operating-lease and finance-lease parts, and cash and equivalents.
FIELD_CODES = (
    "at", "lt", "lct", "lt_noncurrent", "seq", "ceq", "pstk", "nci", "sale",
    "cogs", "gp", "pi", "txt", "ib", "xido", "ni", "oiadp", "dp", "oibdp",
    "dltt", "dltt_base", "dltt_oplease", "dltt_finlease", "che",
)

# Periodic forms: annual reports (domestic and foreign filers) and quarterly reports.
ANNUAL_FORMS = ("10-K", "20-F")
QUARTERLY_FORMS = ("10-Q",)
PERIODIC_FORMS = ANNUAL_FORMS + QUARTERLY_FORMS

COMPANIES = "cik string, ticker string, sic string"

SUBMISSIONS = (
    "cik string, name string, sic string, filings struct<recent: struct<"
    "accessionNumber: array<string>, form: array<string>, "
    "reportDate: array<string>, filingDate: array<string>>>, fetched_at timestamp"
)

FILING_INDEX = (
    "date_filed date, form_type string, cik string, company_name string, file_name string"
)

FACTS = (
    "accession_number string, cik string, tag string, value double, unit string, "
    "period_end date, context string, fy int, fp string"
)

FIELD_DICTIONARY = "field string, definition string"

STORE_META = (
    "family string, cik string, report_date date, datadate string, accession string, "
    "xbrl_status string, ai_mapping string, anchor_residuals string, xbrl_facts int, "
    "written_at timestamp"
)
STORED_FILINGS = STORE_META + "".join(f", {f} double" for f in FIELD_CODES)

CHUNKS = (
    "request_id string, accession_number string, kind string, attempt int, seq int, line string"
)

MESSAGES = (
    "message_id string, body string, sent_at timestamp, receive_count int, queue string"
)

PROGRESS_LOG = (
    "run_id string, ts string, ticker string, cik string, form_type string, "
    "status string, report_date string, error string"
)

SECURITIES = (
    "security_id bigint, ticker string, cik string, cusip string, company_name string, "
    "exchange string, share_code int, valid_from date, valid_to date"
)

DAILY_PRICES = (
    "security_id bigint, ticker string, trade_date date, high double, low double, "
    "close double, volume double, shares_out double, shard int, loaded_at timestamp"
)

ESTIMATES = (
    "estimate_id bigint, est_ticker string, cusip string, analyst_id bigint, measure string, "
    "fiscal_period string, period_end date, announce_date date, value double"
)

TABLE_SCHEMAS = {
    "companies": COMPANIES,
    "submissions": SUBMISSIONS,
    "filing_index": FILING_INDEX,
    "facts": FACTS,
    "field_dictionary": FIELD_DICTIONARY,
    "stored_filings": STORED_FILINGS,
    "chunks": CHUNKS,
    "messages": MESSAGES,
    "progress_log": PROGRESS_LOG,
    "securities": SECURITIES,
    "daily_prices": DAILY_PRICES,
    "estimates": ESTIMATES,
}

# The message body of the filing queue: six fields plus an optional filing date.
MESSAGE_BODY = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in (
            "cik", "ticker", "sic", "form_type", "accession_number", "report_date", "filing_date",
        )
    ]
)
