-- Current accession, status, version count and last write of each store key.
WITH cur AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY family, cik, report_date
      ORDER BY written_at DESC, accession DESC NULLS LAST, xbrl_facts DESC NULLS LAST) AS rn
    FROM stored_filings) WHERE rn = 1
), n AS (SELECT family, cik, report_date, count(*) AS versions FROM stored_filings GROUP BY ALL)
SELECT c.family, c.cik, c.report_date, CASE WHEN c.accession = '' THEN NULL ELSE c.accession END AS accession,
  coalesce(c.xbrl_status, 'ok') AS xbrl_status, n.versions, c.written_at AS last_written
FROM cur c JOIN n USING (family, cik, report_date)
