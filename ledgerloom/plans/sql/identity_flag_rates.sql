-- Share of current filings flagged per identity, family and report year (median from an exact quantile).
WITH cur AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY family, cik, report_date
      ORDER BY written_at DESC, accession DESC NULLS LAST, xbrl_facts DESC NULLS LAST) AS rn
    FROM stored_filings) WHERE rn = 1
), r AS (
  SELECT family, report_date, 'balance' AS identity, "at" - (lt + seq) AS residual, "at" AS lhs FROM cur WHERE "at" IS NOT NULL AND lt IS NOT NULL AND seq IS NOT NULL
  UNION ALL SELECT family, report_date, 'gross', gp - (sale - cogs), gp FROM cur WHERE gp IS NOT NULL AND sale IS NOT NULL AND cogs IS NOT NULL
  UNION ALL SELECT family, report_date, 'pretax', ib - (pi - txt), ib FROM cur WHERE ib IS NOT NULL AND pi IS NOT NULL AND txt IS NOT NULL
  UNION ALL SELECT family, report_date, 'ebitda', oibdp - (oiadp + dp), oibdp FROM cur WHERE oibdp IS NOT NULL AND oiadp IS NOT NULL AND dp IS NOT NULL
  UNION ALL SELECT family, report_date, 'common', ceq - (seq - coalesce(pstk, 0)), ceq FROM cur WHERE ceq IS NOT NULL AND seq IS NOT NULL
  UNION ALL SELECT family, report_date, 'noncurrent', lt_noncurrent - (lt - lct), lt_noncurrent FROM cur WHERE lt_noncurrent IS NOT NULL AND lt IS NOT NULL AND lct IS NOT NULL
  UNION ALL SELECT family, report_date, 'debt', dltt - (coalesce(dltt_base, 0) + coalesce(dltt_oplease, 0) + coalesce(dltt_finlease, 0)), dltt FROM cur
    WHERE dltt IS NOT NULL AND (dltt_base IS NOT NULL OR dltt_oplease IS NOT NULL OR dltt_finlease IS NOT NULL)
), f AS (
  SELECT identity, family, year(report_date) AS report_year,
    coalesce(abs(CASE WHEN lhs <> 0 THEN residual / abs(lhs) END) > 0.01, false) AS flagged
  FROM r
)
SELECT identity, family, report_year, count(*) AS n, count(*) FILTER (WHERE flagged) AS flagged,
  count(*) FILTER (WHERE flagged) / count(*) AS flag_rate
FROM f GROUP BY ALL
