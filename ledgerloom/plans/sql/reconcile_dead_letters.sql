-- Dead-lettered messages, and whether their filing was stored anyway.
WITH latest AS (
  SELECT * FROM (
    SELECT m.*, ROW_NUMBER() OVER (PARTITION BY message_id ORDER BY receive_count DESC, sent_at DESC) AS ln
    FROM messages m WHERE message_id IN (SELECT message_id FROM messages WHERE queue = 'dlq')) WHERE ln = 1
), dec_raw AS (
  SELECT message_id, receive_count, sent_at, queue,
    coalesce(json_type(jb) = 'OBJECT', false) AS is_obj,
    regexp_replace(json_extract_string(jb, '$.cik'), '^\s+|\s+$', '', 'g') AS j_cik, regexp_replace(json_extract_string(jb, '$.ticker'), '^\s+|\s+$', '', 'g') AS j_ticker, regexp_replace(json_extract_string(jb, '$.sic'), '^\s+|\s+$', '', 'g') AS j_sic, regexp_replace(json_extract_string(jb, '$.form_type'), '^\s+|\s+$', '', 'g') AS j_form,
    regexp_replace(json_extract_string(jb, '$.accession_number'), '^\s+|\s+$', '', 'g') AS j_acc, regexp_replace(json_extract_string(jb, '$.report_date'), '^\s+|\s+$', '', 'g') AS j_rep, regexp_replace(json_extract_string(jb, '$.filing_date'), '^\s+|\s+$', '', 'g') AS j_fil
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM latest)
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
),
st AS (
  SELECT DISTINCT CASE WHEN regexp_full_match(cik, '[0-9]+') THEN CASE WHEN length(CASE WHEN ltrim(cik, '0') = '' THEN '0' ELSE ltrim(cik, '0') END) < 10 THEN lpad(CASE WHEN ltrim(cik, '0') = '' THEN '0' ELSE ltrim(cik, '0') END, 10, '0') ELSE CASE WHEN ltrim(cik, '0') = '' THEN '0' ELSE ltrim(cik, '0') END END END AS cik, accession
  FROM stored_filings WHERE accession IS NOT NULL
)
SELECT d.message_id, d.cik, d.accession_number, st.cik IS NOT NULL AS stored, st.cik IS NULL AS lost
FROM decoded d LEFT JOIN st ON st.cik = d.cik AND st.accession = d.accession_number
