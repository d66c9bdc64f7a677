-- Residual of each reported accounting identity, relative gap and flag at 1%.
WITH cur AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY family, cik, report_date
      ORDER BY written_at DESC, accession DESC NULLS LAST, xbrl_facts DESC NULLS LAST) AS rn
    FROM stored_filings) WHERE rn = 1
), r AS (
  SELECT family, cik, report_date, 'balance' AS identity, "at" - (lt + seq) AS residual, "at" AS lhs FROM cur WHERE "at" IS NOT NULL AND lt IS NOT NULL AND seq IS NOT NULL
  UNION ALL
  SELECT family, cik, report_date, 'gross' AS identity, gp - (sale - cogs) AS residual, gp AS lhs FROM cur WHERE gp IS NOT NULL AND sale IS NOT NULL AND cogs IS NOT NULL
  UNION ALL
  SELECT family, cik, report_date, 'pretax' AS identity, ib - (pi - txt) AS residual, ib AS lhs FROM cur WHERE ib IS NOT NULL AND pi IS NOT NULL AND txt IS NOT NULL
  UNION ALL
  SELECT family, cik, report_date, 'ebitda' AS identity, oibdp - (oiadp + dp) AS residual, oibdp AS lhs FROM cur WHERE oibdp IS NOT NULL AND oiadp IS NOT NULL AND dp IS NOT NULL
  UNION ALL
  SELECT family, cik, report_date, 'common' AS identity, ceq - (seq - coalesce(pstk, 0)) AS residual, ceq AS lhs FROM cur WHERE ceq IS NOT NULL AND seq IS NOT NULL
  UNION ALL
  SELECT family, cik, report_date, 'noncurrent' AS identity, lt_noncurrent - (lt - lct) AS residual, lt_noncurrent AS lhs FROM cur WHERE lt_noncurrent IS NOT NULL AND lt IS NOT NULL AND lct IS NOT NULL
  UNION ALL
  SELECT family, cik, report_date, 'debt' AS identity, dltt - (coalesce(dltt_base, 0) + coalesce(dltt_oplease, 0) + coalesce(dltt_finlease, 0)) AS residual, dltt AS lhs FROM cur WHERE dltt IS NOT NULL AND (dltt_base IS NOT NULL OR dltt_oplease IS NOT NULL OR dltt_finlease IS NOT NULL)
)
SELECT family, cik, report_date, identity, residual,
  CASE WHEN lhs <> 0 THEN residual / abs(lhs) END AS relative,
  coalesce(abs(CASE WHEN lhs <> 0 THEN residual / abs(lhs) END) > 0.01, false) AS flagged
FROM r
