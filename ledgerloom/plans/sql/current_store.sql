-- Current row per store key with status, accession and data-date defaults.
WITH cur AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY family, cik, report_date
      ORDER BY written_at DESC, accession DESC NULLS LAST, xbrl_facts DESC NULLS LAST) AS rn
    FROM stored_filings) WHERE rn = 1
)
SELECT family, cik, report_date,
  CASE WHEN regexp_full_match(datadate, '\d{4}-\d{2}-\d{2}') AND TRY_CAST(datadate AS DATE) IS NOT NULL THEN datadate ELSE strftime(report_date, '%Y-%m-%d') END AS datadate,
  CASE WHEN accession = '' THEN NULL ELSE accession END AS accession, coalesce(xbrl_status, 'ok') AS xbrl_status,
  ai_mapping, anchor_residuals, xbrl_facts, written_at,
  "at", lt, lct, lt_noncurrent, seq, ceq, pstk, nci, sale, cogs, gp, pi, txt, ib, xido, ni, oiadp, dp, oibdp, dltt, dltt_base, dltt_oplease, dltt_finlease, che
FROM cur
