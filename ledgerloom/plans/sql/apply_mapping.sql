-- Each key's field values from its filing's primary-context facts at the report date.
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
), tv AS (
  SELECT accession_number, tag, period_end, CASE WHEN min(value) = max(value) THEN min(value) END AS value
  FROM facts WHERE context IS NULL AND value IS NOT NULL GROUP BY ALL
), keys AS (
  SELECT DISTINCT family, cik, report_date, accession FROM a WHERE accession IS NOT NULL
), p AS (
  SELECT family, cik, report_date, accession, field, unnest(list_distinct(tags)) AS tag FROM a WHERE mapped AND accession IS NOT NULL
), fv AS (
  SELECT p.family, p.cik, p.report_date, p.accession, p.field, sum(tv.value) AS v
  FROM p LEFT JOIN tv ON tv.accession_number = p.accession AND tv.tag = p.tag AND tv.period_end = p.report_date
  GROUP BY ALL
)
SELECT keys.family, keys.cik, keys.report_date, keys.accession,
  max(v) FILTER (WHERE field = 'at') AS "at",
  max(v) FILTER (WHERE field = 'lt') AS "lt",
  max(v) FILTER (WHERE field = 'lct') AS "lct",
  max(v) FILTER (WHERE field = 'lt_noncurrent') AS "lt_noncurrent",
  max(v) FILTER (WHERE field = 'seq') AS "seq",
  max(v) FILTER (WHERE field = 'ceq') AS "ceq",
  max(v) FILTER (WHERE field = 'pstk') AS "pstk",
  max(v) FILTER (WHERE field = 'nci') AS "nci",
  max(v) FILTER (WHERE field = 'sale') AS "sale",
  max(v) FILTER (WHERE field = 'cogs') AS "cogs",
  max(v) FILTER (WHERE field = 'gp') AS "gp",
  max(v) FILTER (WHERE field = 'pi') AS "pi",
  max(v) FILTER (WHERE field = 'txt') AS "txt",
  max(v) FILTER (WHERE field = 'ib') AS "ib",
  max(v) FILTER (WHERE field = 'xido') AS "xido",
  max(v) FILTER (WHERE field = 'ni') AS "ni",
  max(v) FILTER (WHERE field = 'oiadp') AS "oiadp",
  max(v) FILTER (WHERE field = 'dp') AS "dp",
  max(v) FILTER (WHERE field = 'oibdp') AS "oibdp",
  max(v) FILTER (WHERE field = 'dltt') AS "dltt",
  max(v) FILTER (WHERE field = 'dltt_base') AS "dltt_base",
  max(v) FILTER (WHERE field = 'dltt_oplease') AS "dltt_oplease",
  max(v) FILTER (WHERE field = 'dltt_finlease') AS "dltt_finlease",
  max(v) FILTER (WHERE field = 'che') AS "che"
FROM keys LEFT JOIN fv USING (family, cik, report_date, accession) GROUP BY ALL
