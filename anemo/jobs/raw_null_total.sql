SELECT COALESCE(sum((timestamp IS NULL)::BIGINT + (turbine_id IS NULL)::BIGINT + (wind_speed IS NULL)::BIGINT + (wind_direction IS NULL)::BIGINT + (power_output IS NULL)::BIGINT + (source_file IS NULL)::BIGINT), 0) AS null_cells FROM raw_readings
