SELECT turbine_id, max(timestamp) AS latest_timestamp FROM stored_readings GROUP BY turbine_id
