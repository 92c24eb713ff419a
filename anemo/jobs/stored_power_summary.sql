SELECT turbine_id, CAST(timezone('UTC', timestamp) AS DATE) AS date,
       CAST(min(power_output) AS DOUBLE) AS min_power_output,
       CAST(max(power_output) AS DOUBLE) AS max_power_output,
       CAST(sum(power_output) AS DOUBLE) / count(power_output) AS avg_power_output,
       stddev_samp(CAST(power_output AS DOUBLE)) AS stddev_power_output
FROM stored_readings GROUP BY turbine_id, CAST(timezone('UTC', timestamp) AS DATE)
