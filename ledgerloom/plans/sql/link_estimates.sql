-- Each estimate's security by 8-character CUSIP valid on the announcement date.
WITH p AS (SELECT DISTINCT substr(cusip, 1, 8) AS cusip8, security_id, valid_from, valid_to FROM securities)
SELECT e.estimate_id, e.est_ticker, min(p.security_id) AS security_id,
  count(DISTINCT p.security_id)::INTEGER AS n_candidates, count(DISTINCT p.security_id) > 1 AS ambiguous
FROM estimates e LEFT JOIN p ON e.cusip = p.cusip8 AND p.valid_from <= e.announce_date
  AND (p.valid_to IS NULL OR e.announce_date <= p.valid_to)
GROUP BY e.estimate_id, e.est_ticker
