-- Queue messages for new, changed or undated filings of universe companies on the index's last day.
WITH co_raw AS (
  SELECT regexp_replace(cik, '^\s+|\s+$', '', 'g') AS k,
         upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS ticker,
         coalesce(regexp_replace(sic, '^\s+|\s+$', '', 'g'), '') AS sic
  FROM companies
), co AS (
  SELECT CASE WHEN length(z) < 10 THEN lpad(z, 10, '0') ELSE z END AS cik, ticker, sic
  FROM (SELECT CASE WHEN ltrim(k, '0') = '' THEN '0' ELSE ltrim(k, '0') END AS z, ticker, sic
        FROM co_raw WHERE regexp_full_match(k, '[0-9]+'))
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
), cur AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY family, cik, report_date
      ORDER BY written_at DESC, accession DESC NULLS LAST, xbrl_facts DESC NULLS LAST) AS rn
    FROM stored_filings) WHERE rn = 1
),
ix AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(cik, '^\s+|\s+$', '', 'g'), '[0-9]+') THEN CASE WHEN length(CASE WHEN ltrim(regexp_replace(cik, '^\s+|\s+$', '', 'g'), '0') = '' THEN '0' ELSE ltrim(regexp_replace(cik, '^\s+|\s+$', '', 'g'), '0') END) < 10 THEN lpad(CASE WHEN ltrim(regexp_replace(cik, '^\s+|\s+$', '', 'g'), '0') = '' THEN '0' ELSE ltrim(regexp_replace(cik, '^\s+|\s+$', '', 'g'), '0') END, 10, '0') ELSE CASE WHEN ltrim(regexp_replace(cik, '^\s+|\s+$', '', 'g'), '0') = '' THEN '0' ELSE ltrim(regexp_replace(cik, '^\s+|\s+$', '', 'g'), '0') END END END AS cik, form_type,
    regexp_replace(regexp_extract(file_name, '([^/]*)$', 1), '\.txt$', '') AS accession_number, date_filed AS filing_date
  FROM filing_index
  WHERE date_filed = (SELECT max(date_filed) FROM filing_index) AND form_type IN ('10-K', '10-Q', '20-F')
), ent AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY accession_number, cik
    ORDER BY filing_date DESC, form_type DESC NULLS LAST) AS en FROM ix) WHERE en = 1
), tick AS (SELECT cik, ticker, max(sic) AS sic FROM co GROUP BY cik, ticker),
rep AS (SELECT accession_number, max(report_date) AS report_date FROM fi GROUP BY accession_number),
items AS (
  SELECT e.cik, t.ticker, t.sic, e.form_type, e.accession_number, r.report_date, e.filing_date, CASE WHEN e.form_type LIKE '%10-K%' OR e.form_type LIKE '%20-F%' THEN 'annual' ELSE 'quarterly' END AS family
  FROM ent e JOIN tick t ON t.cik = e.cik LEFT JOIN rep r ON r.accession_number = e.accession_number
)
SELECT i.cik, i.ticker, i.sic, i.form_type, i.accession_number, i.report_date, i.filing_date
FROM items i LEFT JOIN cur c ON c.family = i.family AND c.cik = i.cik AND c.report_date = i.report_date
WHERE i.report_date IS NULL OR c.rn IS NULL OR c.accession IS DISTINCT FROM i.accession_number
QUALIFY row_number() OVER (PARTITION BY i.accession_number, i.ticker ORDER BY i.filing_date DESC, i.cik DESC) = 1
