SELECT *, CASE WHEN turbine_id IS NULL THEN 'no_turbine_id' ELSE 'no_timestamp' END AS reason
FROM raw_readings WHERE turbine_id IS NULL OR timestamp IS NULL
