WITH r AS (
    SELECT timestamp, turbine_id,
           CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END AS wind_speed,
           CASE WHEN isnan(wind_direction) THEN NULL ELSE wind_direction END AS wind_direction,
           CASE WHEN isnan(power_output) THEN NULL ELSE power_output END AS power_output,
           source_file
    FROM raw_readings
    WHERE turbine_id IS NOT NULL AND timestamp IS NOT NULL
),
s AS (SELECT turbine_id, date, CAST(min_power_output AS DOUBLE) AS min_power_output, CAST(max_power_output AS DOUBLE) AS max_power_output, CAST(avg_power_output AS DOUBLE) AS avg_power_output, CAST(stddev_power_output AS DOUBLE) AS stddev_power_output FROM stored_summaries)
SELECT r.timestamp, r.turbine_id, r.wind_speed, r.wind_direction, r.power_output, r.source_file,
       COALESCE((abs(r.power_output - s.avg_power_output) > 2 * s.stddev_power_output) AND NOT COALESCE(s.min_power_output = s.max_power_output, FALSE), FALSE) AS is_anomaly
FROM r LEFT JOIN s ON s.turbine_id = r.turbine_id AND s.date = CAST(timezone('UTC', r.timestamp) AS DATE)
