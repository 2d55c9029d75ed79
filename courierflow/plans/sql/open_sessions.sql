-- Each courier's open shift with the highest id.
SELECT courier_id, id, start_time, end_time, session_day, has_terminal, transport
FROM (
  SELECT *, row_number() OVER (PARTITION BY courier_id ORDER BY id DESC) AS rn
  FROM shifts WHERE end_real_time IS NULL
) WHERE rn = 1
