-- Monthly SMB and HML from 2x3 June-formed portfolios on size and book-to-market, NYSE breakpoints.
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
),
june AS (SELECT security_id, year(month) AS y, month, cap AS size FROM mly WHERE month(month) = 6),
loc AS (
  SELECT * FROM (
    SELECT j.*, s.cik, s.exchange, s.share_code,
      ROW_NUMBER() OVER (PARTITION BY j.security_id, j.month ORDER BY s.valid_from DESC NULLS LAST) AS sn
    FROM june j LEFT JOIN securities s ON s.security_id = j.security_id AND s.valid_from <= j.month
      AND (s.valid_to IS NULL OR j.month <= s.valid_to)) WHERE sn = 1 AND share_code IN (10, 11)
), decm AS (SELECT security_id, year(month) + 1 AS y, cap AS dec_cap FROM mly WHERE month(month) = 12),
be AS (
  SELECT cik, fyear + 1 AS y, ceq AS be FROM (
    SELECT cik, year(datadate::DATE) AS fyear, ceq,
      ROW_NUMBER() OVER (PARTITION BY cik, year(datadate::DATE) ORDER BY datadate::DATE DESC) AS bn
    FROM panel WHERE regexp_full_match(datadate, '\d{4}-\d{2}-\d{2}')) WHERE bn = 1
), firms AS (
  SELECT loc.security_id, loc.y, loc.exchange, loc.size, be.be / decm.dec_cap AS bm
  FROM loc JOIN be ON be.cik = loc.cik AND be.y = loc.y LEFT JOIN decm ON decm.security_id = loc.security_id AND decm.y = loc.y
  WHERE be.be > 0 AND loc.size > 0 AND decm.dec_cap > 0
), bp AS (
  SELECT y, quantile_cont(size, 0.5) AS md, quantile_cont(bm, 0.3) AS b30, quantile_cont(bm, 0.7) AS b70
  FROM firms WHERE exchange = 'N' GROUP BY y
), asg AS (
  SELECT f.security_id, f.y, (CASE WHEN size <= md THEN 'S' ELSE 'B' END) ||
    (CASE WHEN bm <= b30 THEN 'L' WHEN bm <= b70 THEN 'M' ELSE 'H' END) AS p
  FROM firms f JOIN bp USING (y)
), held AS (
  SELECT m.month, a.p, m.ret, pm.cap AS w
  FROM mly m JOIN asg a ON a.security_id = m.security_id
    AND a.y = CASE WHEN month(m.month) >= 7 THEN year(m.month) ELSE year(m.month) - 1 END
  LEFT JOIN mly pm ON pm.security_id = m.security_id AND pm.month = last_day(m.month - INTERVAL 1 MONTH)
  WHERE m.ret IS NOT NULL AND pm.cap > 0
), ports AS (
  SELECT month, p, sum(w * ret) / sum(w) AS r, count(*) AS k FROM held GROUP BY ALL
), wide AS (
  SELECT month,
    max(r) FILTER (WHERE p = 'SL') AS sl, max(r) FILTER (WHERE p = 'SM') AS sm, max(r) FILTER (WHERE p = 'SH') AS sh,
    max(r) FILTER (WHERE p = 'BL') AS bl, max(r) FILTER (WHERE p = 'BM') AS bm, max(r) FILTER (WHERE p = 'BH') AS bh,
    sum(k) AS n
  FROM ports GROUP BY month
)
SELECT month, (sl + sm + sh) / 3 - (bl + bm + bh) / 3 AS smb, (sh + bh) / 2 - (sl + bl) / 2 AS hml, n::BIGINT AS n FROM wide
