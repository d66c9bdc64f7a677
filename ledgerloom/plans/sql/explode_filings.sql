-- One row per filing of each document, pairing the four arrays up to the shortest.
WITH docs AS (
  SELECT cik, filings.recent AS r FROM submissions
  WHERE filings.recent IS NOT NULL AND filings.recent.accessionNumber IS NOT NULL
    AND filings.recent.form IS NOT NULL AND filings.recent.reportDate IS NOT NULL
    AND filings.recent.filingDate IS NOT NULL
), idx AS (
  SELECT cik, r, unnest(range(1, least(len(r.accessionNumber), len(r.form), len(r.reportDate), len(r.filingDate)) + 1)) AS i
  FROM docs
)
SELECT cik, (i - 1)::INTEGER AS pos, r.accessionNumber[i] AS accession_number, r.form[i] AS form_type,
       CASE WHEN regexp_full_match(r.reportDate[i], '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(r.reportDate[i] AS DATE) END AS report_date,
       CASE WHEN regexp_full_match(r.filingDate[i], '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(r.filingDate[i] AS DATE) END AS filing_date
FROM idx
