-- The hundred smallest universe CIKs absent from the facts cache.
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
), u AS (SELECT DISTINCT cik FROM co WHERE cik NOT IN (SELECT DISTINCT cik FROM facts WHERE cik IS NOT NULL))
SELECT cik, ROW_NUMBER() OVER (ORDER BY cik)::INTEGER AS ordinal FROM u ORDER BY cik LIMIT 100
