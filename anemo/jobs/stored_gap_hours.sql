WITH spans AS (
    SELECT turbine_id, min(timestamp) AS f, max(timestamp) AS l FROM stored_readings GROUP BY turbine_id
),
grid AS (
    SELECT turbine_id, unnest(generate_series(f, l, INTERVAL 1 HOUR)) AS timestamp FROM spans
),
missing AS (
    SELECT g.turbine_id, g.timestamp FROM grid g
    WHERE NOT EXISTS (SELECT 1 FROM stored_readings s WHERE s.turbine_id = g.turbine_id AND s.timestamp = g.timestamp)
)
SELECT turbine_id, count(*) AS missing_hours, min(timestamp) AS first_missing, max(timestamp) AS last_missing
FROM missing GROUP BY turbine_id
