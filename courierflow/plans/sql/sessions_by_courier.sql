-- All shifts of courier 1.
SELECT * FROM shifts WHERE courier_id = 1
