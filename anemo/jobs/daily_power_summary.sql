WITH r AS (
    SELECT timestamp, turbine_id,
           CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END AS wind_speed,
           CASE WHEN isnan(wind_direction) THEN NULL ELSE wind_direction END AS wind_direction,
           CASE WHEN isnan(power_output) THEN NULL ELSE power_output END AS power_output,
           source_file
    FROM raw_readings
    WHERE turbine_id IS NOT NULL AND timestamp IS NOT NULL
)
SELECT turbine_id, CAST(timezone('UTC', timestamp) AS DATE) AS date,
       min(power_output) AS min_power_output,
       max(power_output) AS max_power_output,
       avg(power_output) AS avg_power_output,
       stddev_samp(power_output) AS stddev_power_output
FROM r
GROUP BY turbine_id, CAST(timezone('UTC', timestamp) AS DATE)
