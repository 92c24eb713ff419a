SELECT turbine_id, timestamp, CAST(round(CAST(CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS wind_speed, CAST(round(CAST(CASE WHEN isnan(wind_direction) THEN NULL ELSE wind_direction END AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS wind_direction, CAST(round(CAST(CASE WHEN isnan(power_output) THEN NULL ELSE power_output END AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS power_output FROM raw_readings
