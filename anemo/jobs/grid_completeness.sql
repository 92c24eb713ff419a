WITH r AS (
    SELECT timestamp, turbine_id,
           CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END AS wind_speed,
           CASE WHEN isnan(wind_direction) THEN NULL ELSE wind_direction END AS wind_direction,
           CASE WHEN isnan(power_output) THEN NULL ELSE power_output END AS power_output,
           source_file
    FROM raw_readings
    WHERE turbine_id IS NOT NULL AND timestamp IS NOT NULL
),
spans AS (
    SELECT turbine_id, min(timestamp) AS f, max(timestamp) AS l FROM r GROUP BY turbine_id
),
grid AS (
    SELECT turbine_id, unnest(generate_series(f, l, INTERVAL 1 HOUR)) AS timestamp FROM spans
),
g AS (
    SELECT grid.timestamp, grid.turbine_id, r.wind_speed, r.wind_direction, r.power_output
    FROM grid LEFT JOIN r ON r.turbine_id = grid.turbine_id AND r.timestamp = grid.timestamp
),
ph AS (SELECT turbine_id, timestamp, max(CASE WHEN power_output IS NOT NULL THEN 1 ELSE 0 END) AS obs FROM g GROUP BY turbine_id, timestamp)
SELECT turbine_id, CAST(timezone('UTC', timestamp) AS DATE) AS date, count(*) AS grid_hours, sum(obs) AS observed_hours, count(*) - sum(obs) AS missing_hours FROM ph GROUP BY turbine_id, CAST(timezone('UTC', timestamp) AS DATE)
