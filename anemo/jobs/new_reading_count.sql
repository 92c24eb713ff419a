WITH marks AS (SELECT turbine_id, max(timestamp) AS latest_timestamp FROM stored_readings GROUP BY turbine_id),
b AS (
SELECT x.timestamp, x.turbine_id, x.wind_speed, x.wind_direction, x.power_output, x.source_file
FROM raw_readings x LEFT JOIN marks m ON m.turbine_id = x.turbine_id
WHERE m.latest_timestamp IS NULL OR x.timestamp > m.latest_timestamp
)
SELECT count(*) AS new_rows FROM b
