-- Means of the different readings of each turbine and clock hour, within the pooled fences.
WITH r AS (
    SELECT timestamp, turbine_id,
           CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END AS wind_speed,
           CASE WHEN isnan(wind_direction) THEN NULL ELSE wind_direction END AS wind_direction,
           CASE WHEN isnan(power_output) THEN NULL ELSE power_output END AS power_output,
           source_file
    FROM raw_readings
    WHERE turbine_id IS NOT NULL AND timestamp IS NOT NULL
),
q_long AS (
    SELECT 'wind_speed' AS measure, wind_speed AS value FROM r WHERE wind_speed IS NOT NULL
    UNION ALL SELECT 'wind_direction', wind_direction FROM r WHERE wind_direction IS NOT NULL
    UNION ALL SELECT 'power_output', power_output FROM r WHERE power_output IS NOT NULL
),
q_cnt AS (
    SELECT measure, value, count(*) AS c FROM q_long GROUP BY measure, value
),
q_cum AS (
    SELECT measure, value,
           sum(c) OVER (PARTITION BY measure ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upto,
           sum(c) OVER (PARTITION BY measure) AS n
    FROM q_cnt
),
q_q AS (
    SELECT measure,
           min(value) FILTER (WHERE upto >= 0.25 * n) AS q1,
           min(value) FILTER (WHERE upto >= 0.75 * n) AS q3
    FROM q_cum GROUP BY measure
),
q AS (
    SELECT m.measure, q.q1, q.q3, q.q1 - 1.5 * (q.q3 - q.q1) AS lower, q.q3 + 1.5 * (q.q3 - q.q1) AS upper
    FROM (VALUES ('wind_speed'), ('wind_direction'), ('power_output')) m(measure)
    LEFT JOIN q_q q ON q.measure = m.measure
),
fw AS (
    SELECT max(CASE WHEN measure = 'wind_speed' THEN lower END) AS lo_wind_speed, max(CASE WHEN measure = 'wind_speed' THEN upper END) AS hi_wind_speed, max(CASE WHEN measure = 'wind_direction' THEN lower END) AS lo_wind_direction, max(CASE WHEN measure = 'wind_direction' THEN upper END) AS hi_wind_direction, max(CASE WHEN measure = 'power_output' THEN lower END) AS lo_power_output, max(CASE WHEN measure = 'power_output' THEN upper END) AS hi_power_output FROM q
),
readings AS (
    SELECT DISTINCT timestamp, turbine_id, wind_speed, wind_direction, power_output FROM r
),
masked AS (
    SELECT turbine_id, date_trunc('hour', timestamp) AS timestamp,
           CASE WHEN wind_speed < lo_wind_speed OR wind_speed > hi_wind_speed THEN NULL ELSE wind_speed END AS wind_speed,
           CASE WHEN wind_direction < lo_wind_direction OR wind_direction > hi_wind_direction THEN NULL ELSE wind_direction END AS wind_direction,
           CASE WHEN power_output < lo_power_output OR power_output > hi_power_output THEN NULL ELSE power_output END AS power_output
    FROM readings, fw
),
means AS (
    SELECT turbine_id, timestamp, count(*) AS readings, avg(wind_speed) AS wind_speed, avg(power_output) AS power_output,
           sum(sin(radians(wind_direction))) AS east, sum(cos(radians(wind_direction))) AS north
    FROM masked GROUP BY turbine_id, timestamp
)
SELECT turbine_id, timestamp, readings, wind_speed,
       CASE WHEN sqrt(east * east + north * north) >= 0.000001
            THEN (round(degrees(atan2(east, north)), 6) + 360) % 360 END AS wind_direction,
       power_output
FROM means
