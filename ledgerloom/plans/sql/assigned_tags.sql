-- Sorted distinct tags over each key's mapped fields.
WITH cur AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY family, cik, report_date
      ORDER BY written_at DESC, accession DESC NULLS LAST, xbrl_facts DESC NULLS LAST) AS rn
    FROM stored_filings) WHERE rn = 1
), m AS (
  SELECT family, cik, report_date, CASE WHEN accession = '' THEN NULL ELSE accession END AS accession,
    CASE WHEN json_valid(ai_mapping) THEN ai_mapping END AS j
  FROM cur
), obj AS (
  SELECT family, cik, report_date, accession, j::JSON AS j FROM m WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
), k AS (
  SELECT family, cik, report_date, accession, j, unnest(json_keys(j)) AS field FROM obj
), v AS (
  SELECT family, cik, report_date, accession, field, json_extract(j, '$."' || field || '"') AS val FROM k
), t AS (
  SELECT *, json_type(val) AS ty FROM v
), a AS (
  SELECT family, cik, report_date, accession, field,
    NOT (ty = 'NULL' OR (ty = 'VARCHAR' AND json_extract_string(val, '$') = '')
         OR (ty = 'ARRAY' AND json_array_length(val) = 0) OR (ty = 'OBJECT' AND val::VARCHAR = '{}')
         OR (ty = 'BOOLEAN' AND val::VARCHAR = 'false')
         OR (ty IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND TRY_CAST(json_extract_string(val, '$') AS DOUBLE) = 0)) AS mapped,
    CASE WHEN ty = 'VARCHAR' AND json_extract_string(val, '$') <> '' THEN [json_extract_string(val, '$')]
         WHEN ty = 'ARRAY' THEN list_transform(list_filter(json_extract(val, '$[*]'), lambda x: json_type(x) = 'VARCHAR'),
                                               lambda x: json_extract_string(x, '$'))
         ELSE []::VARCHAR[] END AS tags
  FROM t
), asg AS (
  SELECT family, cik, report_date, list_sort(list_distinct(flatten(list(tags)))) AS tags FROM a WHERE mapped GROUP BY ALL
), av AS (
  SELECT accession_number, list_sort(list(DISTINCT tag)) AS av FROM facts GROUP BY accession_number
)
SELECT family, cik, report_date, tags, len(tags)::INTEGER AS n_tags FROM asg
