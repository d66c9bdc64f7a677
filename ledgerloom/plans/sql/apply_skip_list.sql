-- Work items with the skip flag of an empty skip list.
WITH co_raw AS (
  SELECT regexp_replace(cik, '^\s+|\s+$', '', 'g') AS k,
         upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS ticker,
         coalesce(regexp_replace(sic, '^\s+|\s+$', '', 'g'), '') AS sic
  FROM companies
), co_digits AS (
  SELECT CASE WHEN ltrim(k, '0') = '' THEN '0' ELSE ltrim(k, '0') END AS z, ticker, sic
  FROM co_raw WHERE regexp_full_match(k, '[0-9]+')
), co AS (
  SELECT CASE WHEN length(z) < 10 THEN lpad(z, 10, '0') ELSE z END AS cik, ticker, sic FROM co_digits
), docs AS (
  SELECT cik, filings.recent AS r FROM submissions
  WHERE filings.recent IS NOT NULL AND filings.recent.accessionNumber IS NOT NULL
    AND filings.recent.form IS NOT NULL AND filings.recent.reportDate IS NOT NULL
    AND filings.recent.filingDate IS NOT NULL
), idx AS (
  SELECT cik, r, unnest(range(1, least(len(r.accessionNumber), len(r.form), len(r.reportDate), len(r.filingDate)) + 1)) AS i
  FROM docs
), fi AS (
  SELECT cik, (i - 1)::INTEGER AS pos, r.accessionNumber[i] AS accession_number, r.form[i] AS form_type,
         CASE WHEN regexp_full_match(r.reportDate[i], '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(r.reportDate[i] AS DATE) END AS report_date,
         CASE WHEN regexp_full_match(r.filingDate[i], '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(r.filingDate[i] AS DATE) END AS filing_date
  FROM idx
), el AS (
  SELECT * FROM fi
  WHERE form_type IN ('10-K', '20-F', '10-Q')
    AND filing_date >= DATE '2026-12-31' - 1825
    AND report_date IS NOT NULL AND accession_number IS NOT NULL AND accession_number <> ''
    AND regexp_full_match(split_part(accession_number, '-', 1), '[0-9]+') AND regexp_full_match(cik, '[0-9]+')
    AND split_part(accession_number, '-', 1)::HUGEINT = cik::HUGEINT
)
SELECT co.cik, co.ticker, el.accession_number, el.report_date, false AS skipped FROM el JOIN co ON co.cik = el.cik
