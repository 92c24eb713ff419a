WITH marks AS (SELECT turbine_id, max(timestamp) AS latest_timestamp FROM stored_readings GROUP BY turbine_id),
b AS (
SELECT x.timestamp, x.turbine_id, x.wind_speed, x.wind_direction, x.power_output, x.source_file
FROM raw_readings x LEFT JOIN marks m ON m.turbine_id = x.turbine_id
WHERE m.latest_timestamp IS NULL OR x.timestamp > m.latest_timestamp
),
bd AS (SELECT turbine_id, CAST(timezone('UTC', timestamp) AS DATE) AS date, count(*) AS new_rows FROM b WHERE turbine_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1, 2),
sd AS (SELECT turbine_id, CAST(timezone('UTC', timestamp) AS DATE) AS date, count(*) AS stored_hours FROM stored_readings GROUP BY 1, 2)
SELECT bd.turbine_id, bd.date, sd.stored_hours, bd.new_rows FROM bd JOIN sd ON sd.turbine_id = bd.turbine_id AND sd.date = bd.date
