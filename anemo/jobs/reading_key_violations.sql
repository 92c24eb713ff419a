WITH v AS (SELECT turbine_id, timestamp, count(*) AS n FROM raw_readings GROUP BY turbine_id, timestamp, wind_speed, wind_direction, power_output),
k AS (SELECT turbine_id, timestamp, sum(n) AS rows, count(*) AS distinct_rows FROM v GROUP BY turbine_id, timestamp),
st AS (SELECT DISTINCT turbine_id, timestamp FROM stored_readings)
SELECT k.turbine_id, k.timestamp, k.rows, k.distinct_rows, st.turbine_id IS NOT NULL AS in_store
FROM k LEFT JOIN st ON st.turbine_id = k.turbine_id AND st.timestamp = k.timestamp
WHERE k.rows > 1 OR k.turbine_id IS NULL OR k.timestamp IS NULL OR st.turbine_id IS NOT NULL
