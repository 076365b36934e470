-- The calls as landed.
SELECT * FROM call_center_raw
