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
)
SELECT turbine_id, timestamp FROM grid
