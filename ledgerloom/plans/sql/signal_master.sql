-- Daily rows with identifiers, return, capitalisation and fundamentals in force.
WITH px AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY security_id, trade_date
      ORDER BY loaded_at DESC, (close IS NOT NULL) DESC, close DESC NULLS LAST) AS rn
    FROM daily_prices) WHERE rn = 1
), dly AS (
  SELECT security_id, trade_date, abs(close) AS price, abs(close) * shares_out AS cap,
    abs(close) / NULLIF(LAG(abs(close)) OVER (PARTITION BY security_id ORDER BY trade_date), 0) - 1 AS ret
  FROM px
), mly AS (
  SELECT security_id, last_day(trade_date) AS month,
    CASE WHEN count(ret) > 0 THEN product(1 + ret) - 1 END AS ret, count(*)::INTEGER AS n_days,
    max_by(price, CASE WHEN price IS NOT NULL THEN trade_date END) AS price,
    max_by(cap, CASE WHEN price IS NOT NULL THEN trade_date END) AS cap
  FROM dly GROUP BY ALL
), cur AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY family, cik, report_date
      ORDER BY written_at DESC, accession DESC NULLS LAST, xbrl_facts DESC NULLS LAST) AS rn
    FROM stored_filings) WHERE rn = 1
), s1 AS (
  SELECT *, coalesce(seq, CASE WHEN coalesce(pstk, 0) = 0 AND coalesce(nci, 0) = 0 THEN ceq END) AS seq1,
    coalesce(gp, sale - cogs) AS gp1, coalesce(ib, pi - txt) AS ib1, coalesce(oibdp, oiadp + dp) AS oibdp1
  FROM cur
), s2 AS (
  SELECT *, coalesce(ceq, seq1 - coalesce(pstk, 0)) AS ceq2, coalesce(lt, "at" - seq1) AS lt2,
    coalesce(ni, CASE WHEN coalesce(xido, 0) = 0 THEN ib1 END) AS ni2
  FROM s1
), der AS (
  SELECT family, cik, report_date, written_at,
    CASE WHEN accession = '' THEN NULL ELSE accession END AS accession,
    CASE WHEN regexp_full_match(datadate, '\d{4}-\d{2}-\d{2}') AND TRY_CAST(datadate AS DATE) IS NOT NULL
         THEN datadate ELSE strftime(report_date, '%Y-%m-%d') END AS datadate,
    "at", seq1 AS seq, ceq2 AS ceq, gp1 AS gp, ib1 AS ib, oibdp1 AS oibdp, lt2 AS lt, ni2 AS ni, sale,
    coalesce(lt_noncurrent, lt2 - lct) AS lt_noncurrent,
    CASE WHEN dltt_base IS NOT NULL OR dltt_oplease IS NOT NULL OR dltt_finlease IS NOT NULL
         THEN coalesce(dltt_base, 0) + coalesce(dltt_oplease, 0) + coalesce(dltt_finlease, 0) ELSE dltt END AS dltt
  FROM s2
), panel AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY family, cik, datadate
      ORDER BY written_at DESC, report_date DESC, accession DESC NULLS LAST) AS pn
    FROM der) WHERE pn = 1 AND family = 'annual'
), av AS (
  SELECT cik, datadate, "at", ceq, seq, sale, ib, ni,
    last_day(last_day(datadate::DATE) + to_months(6)) AS s,
    last_day(last_day(datadate::DATE) + to_months(18)) AS stale
  FROM panel WHERE regexp_full_match(datadate, '\d{4}-\d{2}-\d{2}')
), lim AS (
  SELECT *, least(stale, coalesce(last_day(LEAD(s) OVER (PARTITION BY cik ORDER BY datadate) - to_months(1)), stale), DATE '2026-12-31') AS e
  FROM av
), mf AS (
  SELECT cik, last_day(s + to_months(i::INTEGER)) AS month, datadate, "at", ceq, seq, sale, ib, ni
  FROM (SELECT *, unnest(range(0, (date_diff('month', s, e) + 1))) AS i FROM lim WHERE e >= s)
), loc AS (
  SELECT * FROM (
    SELECT d.*, s.ticker, s.cik, ROW_NUMBER() OVER (PARTITION BY d.security_id, d.trade_date ORDER BY s.valid_from DESC NULLS LAST) AS sn
    FROM dly d LEFT JOIN securities s ON s.security_id = d.security_id AND s.valid_from <= d.trade_date
      AND (s.valid_to IS NULL OR d.trade_date <= s.valid_to)) WHERE sn = 1
)
SELECT loc.security_id, loc.trade_date, loc.ticker, loc.cik, loc.ret, loc.cap, mf.datadate, mf."at", mf.ceq, mf.ni
FROM loc LEFT JOIN mf ON mf.cik = loc.cik AND mf.month = last_day(loc.trade_date - to_months(1))
