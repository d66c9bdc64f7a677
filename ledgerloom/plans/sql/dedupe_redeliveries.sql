-- One item per store key (per accession when undated) from all deliveries, classified against the store.
WITH dec_raw AS (
  SELECT message_id, receive_count, sent_at, queue,
    coalesce(json_type(jb) = 'OBJECT', false) AS is_obj,
    regexp_replace(json_extract_string(jb, '$.cik'), '^\s+|\s+$', '', 'g') AS j_cik, regexp_replace(json_extract_string(jb, '$.ticker'), '^\s+|\s+$', '', 'g') AS j_ticker, regexp_replace(json_extract_string(jb, '$.sic'), '^\s+|\s+$', '', 'g') AS j_sic, regexp_replace(json_extract_string(jb, '$.form_type'), '^\s+|\s+$', '', 'g') AS j_form,
    regexp_replace(json_extract_string(jb, '$.accession_number'), '^\s+|\s+$', '', 'g') AS j_acc, regexp_replace(json_extract_string(jb, '$.report_date'), '^\s+|\s+$', '', 'g') AS j_rep, regexp_replace(json_extract_string(jb, '$.filing_date'), '^\s+|\s+$', '', 'g') AS j_fil
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM messages)
), dec AS (
  SELECT message_id, receive_count, sent_at, queue,
    CASE WHEN NOT is_obj THEN 'not_json'
         WHEN coalesce(length(j_cik), 0) = 0 OR coalesce(length(j_ticker), 0) = 0
           OR coalesce(length(j_form), 0) = 0 OR coalesce(length(j_acc), 0) = 0 THEN 'missing_field'
         WHEN NOT regexp_full_match(j_cik, '[0-9]+') THEN 'bad_cik' END AS reason,
    j_cik, j_ticker, j_sic, j_form, j_acc, j_rep, j_fil
  FROM dec_raw
), decoded AS (
  SELECT message_id, receive_count, sent_at, queue, reason IS NULL AS valid, reason,
    CASE WHEN reason IS NULL THEN CASE WHEN length(CASE WHEN ltrim(j_cik, '0') = '' THEN '0' ELSE ltrim(j_cik, '0') END) < 10 THEN lpad(CASE WHEN ltrim(j_cik, '0') = '' THEN '0' ELSE ltrim(j_cik, '0') END, 10, '0') ELSE CASE WHEN ltrim(j_cik, '0') = '' THEN '0' ELSE ltrim(j_cik, '0') END END END AS cik,
    CASE WHEN reason IS NULL THEN upper(j_ticker) END AS ticker,
    CASE WHEN reason IS NULL THEN coalesce(j_sic, '') END AS sic,
    CASE WHEN reason IS NULL THEN j_form END AS form_type,
    CASE WHEN reason IS NULL THEN j_acc END AS accession_number,
    CASE WHEN reason IS NULL AND regexp_full_match(j_rep, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(j_rep AS DATE) END AS report_date,
    CASE WHEN reason IS NULL AND regexp_full_match(j_fil, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(j_fil AS DATE) END AS filing_date
  FROM dec
), cur AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY family, cik, report_date
      ORDER BY written_at DESC, accession DESC NULLS LAST, xbrl_facts DESC NULLS LAST) AS rn
    FROM stored_filings) WHERE rn = 1
),
first_sent AS (SELECT message_id, min(sent_at) AS fs FROM decoded WHERE valid GROUP BY message_id),
cand AS (
  SELECT CASE WHEN form_type LIKE '%10-K%' OR form_type LIKE '%20-F%' THEN 'annual' ELSE 'quarterly' END AS family, cik, report_date, accession_number, ticker,
    coalesce(filing_date, CAST(fs AS DATE)) AS filing_date,
    CASE WHEN report_date IS NULL THEN accession_number END AS uk
  FROM decoded JOIN first_sent USING (message_id) WHERE valid
), win AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY CASE WHEN uk IS NULL THEN family END, CASE WHEN uk IS NULL THEN cik END, report_date, uk
    ORDER BY filing_date DESC NULLS LAST, accession_number DESC NULLS LAST, ticker DESC NULLS LAST) AS wn FROM cand) WHERE wn = 1
), cls AS (
  SELECT w.family, w.cik, w.report_date, w.accession_number, w.ticker, w.filing_date,
    CASE WHEN w.report_date IS NULL THEN 'undated' WHEN c.rn IS NULL THEN 'new'
         WHEN c.accession = w.accession_number THEN 'unchanged' ELSE 'changed' END AS status
  FROM win w LEFT JOIN cur c ON c.family = w.family AND c.cik = w.cik AND c.report_date = w.report_date
)
SELECT *, status <> 'unchanged' AS process FROM cls
