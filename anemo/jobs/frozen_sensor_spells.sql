-- Runs of one repeated value that touch six or more clock hours.
WITH r AS (
    SELECT timestamp, turbine_id,
           CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END AS wind_speed,
           CASE WHEN isnan(wind_direction) THEN NULL ELSE wind_direction END AS wind_direction,
           CASE WHEN isnan(power_output) THEN NULL ELSE power_output END AS power_output,
           source_file
    FROM raw_readings
    WHERE turbine_id IS NOT NULL AND timestamp IS NOT NULL
),
v AS (
    SELECT turbine_id, timestamp, 'wind_speed' AS measure, wind_speed AS value FROM r WHERE wind_speed IS NOT NULL
    UNION ALL SELECT turbine_id, timestamp, 'wind_direction', wind_direction FROM r WHERE wind_direction IS NOT NULL
    UNION ALL SELECT turbine_id, timestamp, 'power_output', power_output FROM r WHERE power_output IS NOT NULL
),
-- A time with different values has none that a spell could hold.
each AS (
    SELECT turbine_id, measure, timestamp, CASE WHEN min(value) = max(value) THEN min(value) END AS value
    FROM v GROUP BY turbine_id, measure, timestamp
),
changes AS (
    SELECT *, coalesce(value = lag(value) OVER (PARTITION BY turbine_id, measure ORDER BY timestamp), false) AS same FROM each
),
spells AS (
    SELECT *, count(*) FILTER (WHERE NOT same) OVER (PARTITION BY turbine_id, measure ORDER BY timestamp) AS spell FROM changes
)
SELECT turbine_id, measure, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp, min(value) AS value,
       count(DISTINCT date_trunc('hour', timestamp)) AS hours
FROM spells
WHERE value IS NOT NULL AND (value <> 0 OR measure = 'wind_direction')
GROUP BY turbine_id, measure, spell
HAVING count(DISTINCT date_trunc('hour', timestamp)) >= 6
