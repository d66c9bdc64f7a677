WITH dead AS (
  SELECT count(*) AS n FROM (
    SELECT message_id FROM messages GROUP BY message_id
    HAVING bool_or(queue = 'dlq') OR max(receive_count) > 3)
), days AS (
  SELECT 'daily_prices' AS source, trade_date AS day FROM daily_prices
  UNION ALL SELECT 'estimates', announce_date FROM estimates
  UNION ALL SELECT 'filing_index', date_filed FROM filing_index
  UNION ALL SELECT 'stored_filings', CAST(written_at AS DATE) FROM stored_filings
  UNION ALL SELECT 'messages', CAST(sent_at AS DATE) FROM messages
  UNION ALL SELECT 'progress_log', CAST(TRY_CAST(ts AS TIMESTAMP) AS DATE) FROM progress_log
), report AS (
  SELECT s.source, count(d.source) AS n_rows, max(d.day) FILTER (d.day <= DATE '2026-12-31') AS latest
  FROM (VALUES ('daily_prices'), ('estimates'), ('filing_index'), ('stored_filings'), ('messages'), ('progress_log')) s(source)
  LEFT JOIN days d ON d.source = s.source GROUP BY s.source
)
SELECT source, n_rows, latest, CAST(DATE '2026-12-31' - latest AS INTEGER) AS age_days,
  coalesce(DATE '2026-12-31' - latest > 3, true) AS stale,
  CAST(CASE source
    WHEN 'daily_prices' THEN 6 - (SELECT count(DISTINCT shard) FROM daily_prices WHERE shard BETWEEN 0 AND 5 AND trade_date = latest)
    WHEN 'messages' THEN (SELECT n FROM dead)
    WHEN 'progress_log' THEN (SELECT count(*) FROM progress_log WHERE CAST(TRY_CAST(ts AS TIMESTAMP) AS DATE) = latest AND status NOT IN ('ok', 'skipped'))
    ELSE 0 END AS BIGINT) AS problems
FROM report
