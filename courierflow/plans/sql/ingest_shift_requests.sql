-- Shifts opened by valid start_shift requests: earliest valid request per session id.
WITH r AS (
  SELECT DISTINCT ON (seq) * FROM courier_requests WHERE kind = 'start_shift' AND session_id IS NOT NULL
), j AS (
  SELECT r.*, CASE WHEN json_valid(body) THEN body END AS b FROM r
), v AS (
  SELECT seq, ts, courier_id, session_id,
    json_extract_string(b, '$.start_time') AS st, json_extract_string(b, '$.end_time') AS et,
    json_extract(b, '$.has_terminal') AS ht, json_extract_string(b, '$.transport') AS tr,
    json_type(b) AS top, json_type(b, '$.start_time') AS t_st, json_type(b, '$.end_time') AS t_et,
    json_type(b, '$.has_terminal') AS t_ht, json_type(b, '$.transport') AS t_tr
  FROM j WHERE b IS NOT NULL
), ok AS (
  SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY ts, seq) AS rn FROM v
  WHERE top = 'OBJECT' AND t_st = 'VARCHAR' AND t_et = 'VARCHAR' AND t_ht = 'BOOLEAN' AND t_tr = 'VARCHAR'
    AND regexp_full_match(st, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
    AND regexp_full_match(et, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
    AND tr IN ('Car', 'Feet', 'Bicycle')
)
SELECT session_id AS id, courier_id,
  CAST(substr(st, 1, 2) AS INTEGER) * 3600 + CAST(substr(st, 4, 2) AS INTEGER) * 60 + CAST(substr(st, 7, 2) AS INTEGER) AS start_time,
  CAST(substr(et, 1, 2) AS INTEGER) * 3600 + CAST(substr(et, 4, 2) AS INTEGER) * 60 + CAST(substr(et, 7, 2) AS INTEGER) AS end_time,
  CAST(ts AS DATE) AS session_day, CAST(NULL AS INTEGER) AS end_real_time,
  CAST(ht AS BOOLEAN) AS has_terminal, tr AS transport
FROM ok WHERE rn = 1
