-- Distinct non-empty tickers of the cleaned universe, round-robin over six shards.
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
), t AS (SELECT DISTINCT ticker FROM co WHERE ticker <> '')
SELECT ticker, ((ROW_NUMBER() OVER (ORDER BY ticker) - 1) % 6)::INTEGER AS shard FROM t
