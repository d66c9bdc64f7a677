-- Content and reasoning texts of each logged response's last attempt, up to [DONE].
WITH lastatt AS (SELECT request_id, max(attempt) AS attempt FROM chunks GROUP BY request_id),
lines AS (SELECT DISTINCT ON (c.request_id, c.attempt, c.seq) c.* FROM chunks c JOIN lastatt USING (request_id, attempt)),
p AS (
  SELECT request_id, accession_number, kind, attempt, seq,
    CASE WHEN starts_with(regexp_replace(line, '^\s+|\s+$', '', 'g'), 'data:') THEN regexp_replace(substr(regexp_replace(line, '^\s+|\s+$', '', 'g'), 6), '^\s+|\s+$', '', 'g') END AS payload
  FROM lines
), d AS (
  SELECT request_id, min(seq) FILTER (WHERE payload = '[DONE]') AS done_seq FROM p GROUP BY request_id
), r AS (
  SELECT p.*, d.done_seq,
    CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.choices[0].delta.content') END AS c,
    CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.choices[0].delta.reasoning') END AS rs
  FROM p JOIN d USING (request_id)
), assembled AS (
  SELECT request_id, min(accession_number) AS accession_number, min(kind) AS kind, max(attempt) AS attempt,
    coalesce(string_agg(c, '' ORDER BY seq) FILTER (WHERE (done_seq IS NULL OR seq < done_seq) AND c <> ''), '') AS content,
    coalesce(string_agg(rs, '' ORDER BY seq) FILTER (WHERE (done_seq IS NULL OR seq < done_seq) AND rs <> ''), '') AS reasoning,
    min(done_seq) IS NOT NULL AS done
  FROM r GROUP BY request_id
)
SELECT request_id, accession_number, kind, attempt, content, reasoning, done FROM assembled
