-- Fields filled from the accounting identities in four stages.
WITH cur AS (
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
)
SELECT family, cik, report_date, seq, ceq, gp, ib, oibdp, lt, ni, lt_noncurrent, dltt FROM der
