-- Universe CIK matches of each securities row's ticker, with ambiguity flags.
WITH co_raw AS (
  SELECT regexp_replace(cik, '^\s+|\s+$', '', 'g') AS k,
         upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS ticker
  FROM companies
), co AS (
  SELECT CASE WHEN length(z) < 10 THEN lpad(z, 10, '0') ELSE z END AS cik, ticker
  FROM (SELECT CASE WHEN ltrim(k, '0') = '' THEN '0' ELSE ltrim(k, '0') END AS z, ticker
        FROM co_raw WHERE regexp_full_match(k, '[0-9]+'))
), m AS (
  SELECT ticker AS tk, count(*) AS n, min(cik) AS c FROM (SELECT DISTINCT ticker, cik FROM co WHERE ticker <> '') GROUP BY ticker
), s AS (
  SELECT *, upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS tk FROM securities
), ov AS (
  SELECT DISTINCT a.security_id, a.valid_from FROM s a JOIN s b
    ON a.tk = b.tk AND a.security_id <> b.security_id
   AND a.valid_from <= coalesce(b.valid_to, DATE '9999-12-31') AND b.valid_from <= coalesce(a.valid_to, DATE '9999-12-31')
)
SELECT s.security_id, s.valid_from, s.valid_to, s.ticker, s.cik,
  CASE WHEN coalesce(m.n, 0) = 1 THEN m.c END AS universe_cik, coalesce(m.n, 0)::INTEGER AS n_matches,
  coalesce(m.n, 0) > 1 OR coalesce(s.cik IS NOT NULL AND m.n = 1 AND s.cik <> m.c, false) OR ov.security_id IS NOT NULL AS ambiguous
FROM s LEFT JOIN m ON m.tk = s.tk LEFT JOIN ov ON ov.security_id = s.security_id AND ov.valid_from = s.valid_from
