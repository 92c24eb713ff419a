SELECT count(*) FILTER (WHERE timestamp IS NULL) AS timestamp, count(*) FILTER (WHERE turbine_id IS NULL) AS turbine_id, count(*) FILTER (WHERE wind_speed IS NULL) AS wind_speed, count(*) FILTER (WHERE wind_direction IS NULL) AS wind_direction, count(*) FILTER (WHERE power_output IS NULL) AS power_output, count(*) FILTER (WHERE source_file IS NULL) AS source_file FROM raw_readings
