-- Outcome counts per run over the whole progress log.
SELECT run_id, count(*) FILTER (WHERE status = 'ok') AS ok, count(*) FILTER (WHERE status = 'skipped') AS skipped,
  count(*) FILTER (WHERE status IS DISTINCT FROM 'ok' AND status IS DISTINCT FROM 'skipped') AS errors,
  count(*) FILTER (WHERE status IN ('ok', 'skipped')) AS done, count(*) AS total
FROM progress_log GROUP BY run_id
