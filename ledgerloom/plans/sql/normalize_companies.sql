-- Cleaned universe: trimmed columns, digit CIKs padded to 10, upper-case tickers.
WITH raw AS (
  SELECT regexp_replace(cik, '^\s+|\s+$', '', 'g') AS k,
         upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS ticker,
         coalesce(regexp_replace(sic, '^\s+|\s+$', '', 'g'), '') AS sic
  FROM companies
), digits AS (
  SELECT CASE WHEN ltrim(k, '0') = '' THEN '0' ELSE ltrim(k, '0') END AS z, ticker, sic
  FROM raw WHERE regexp_full_match(k, '[0-9]+')
)
SELECT CASE WHEN length(z) < 10 THEN lpad(z, 10, '0') ELSE z END AS cik, ticker, sic FROM digits
