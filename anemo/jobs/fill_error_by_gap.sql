-- Hide each stretch of n known values between known neighbours, fill it, and compare.
WITH r AS (
    SELECT timestamp, turbine_id,
           CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END AS wind_speed,
           CASE WHEN isnan(wind_direction) THEN NULL ELSE wind_direction END AS wind_direction,
           CASE WHEN isnan(power_output) THEN NULL ELSE power_output END AS power_output,
           source_file
    FROM raw_readings
    WHERE turbine_id IS NOT NULL AND timestamp IS NOT NULL
),
spans AS (
    SELECT turbine_id, min(timestamp) AS f, max(timestamp) AS l FROM r GROUP BY turbine_id
),
grid AS (
    SELECT turbine_id, unnest(generate_series(f, l, INTERVAL 1 HOUR)) AS timestamp FROM spans
),
g AS (
    SELECT grid.timestamp, grid.turbine_id, r.wind_speed, r.wind_direction, r.power_output
    FROM grid LEFT JOIN r ON r.turbine_id = grid.turbine_id AND r.timestamp = grid.timestamp
),
gq_long AS (
    SELECT 'wind_speed' AS measure, wind_speed AS value FROM g WHERE wind_speed IS NOT NULL
    UNION ALL SELECT 'wind_direction', wind_direction FROM g WHERE wind_direction IS NOT NULL
    UNION ALL SELECT 'power_output', power_output FROM g WHERE power_output IS NOT NULL
),
gq_cnt AS (
    SELECT measure, value, count(*) AS c FROM gq_long GROUP BY measure, value
),
gq_cum AS (
    SELECT measure, value,
           sum(c) OVER (PARTITION BY measure ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upto,
           sum(c) OVER (PARTITION BY measure) AS n
    FROM gq_cnt
),
gq_q AS (
    SELECT measure,
           min(value) FILTER (WHERE upto >= 0.25 * n) AS q1,
           min(value) FILTER (WHERE upto >= 0.75 * n) AS q3
    FROM gq_cum GROUP BY measure
),
gq AS (
    SELECT m.measure, q.q1, q.q3, q.q1 - 1.5 * (q.q3 - q.q1) AS lower, q.q3 + 1.5 * (q.q3 - q.q1) AS upper
    FROM (VALUES ('wind_speed'), ('wind_direction'), ('power_output')) m(measure)
    LEFT JOIN gq_q q ON q.measure = m.measure
),
fw AS (
    SELECT max(CASE WHEN measure = 'wind_speed' THEN lower END) AS lo_wind_speed, max(CASE WHEN measure = 'wind_speed' THEN upper END) AS hi_wind_speed, max(CASE WHEN measure = 'wind_direction' THEN lower END) AS lo_wind_direction, max(CASE WHEN measure = 'wind_direction' THEN upper END) AS hi_wind_direction, max(CASE WHEN measure = 'power_output' THEN lower END) AS lo_power_output, max(CASE WHEN measure = 'power_output' THEN upper END) AS hi_power_output FROM gq
),
gm AS (
    SELECT timestamp, turbine_id, CASE WHEN wind_speed < lo_wind_speed OR wind_speed > hi_wind_speed THEN NULL ELSE wind_speed END AS wind_speed, CASE WHEN wind_direction < lo_wind_direction OR wind_direction > hi_wind_direction THEN NULL ELSE wind_direction END AS wind_direction, CASE WHEN power_output < lo_power_output OR power_output > hi_power_output THEN NULL ELSE power_output END AS power_output FROM g, fw
),
gi_pos AS (
    SELECT *, row_number() OVER (PARTITION BY turbine_id ORDER BY timestamp, power_output ASC NULLS LAST, wind_speed ASC NULLS LAST, wind_direction ASC NULLS LAST) AS pos FROM gm
),
v AS (
    SELECT turbine_id, pos, 'wind_speed' AS measure, wind_speed AS value FROM gi_pos WHERE wind_speed IS NOT NULL
    UNION ALL SELECT turbine_id, pos, 'wind_direction', wind_direction FROM gi_pos WHERE wind_direction IS NOT NULL
    UNION ALL SELECT turbine_id, pos, 'power_output', power_output FROM gi_pos WHERE power_output IS NOT NULL
),
-- Known values in a row have one difference of position and rank.
runs AS (
    SELECT *, pos - row_number() OVER (PARTITION BY turbine_id, measure ORDER BY pos) AS run FROM v
),
gaps AS (SELECT unnest([1, 3, 6, 12, 24])::INTEGER AS n),
trials AS (
    SELECT a.turbine_id, a.measure, a.pos, g.n, a.value AS before, b.value AS after
    FROM runs a CROSS JOIN gaps g
    JOIN runs b ON b.turbine_id = a.turbine_id AND b.measure = a.measure AND b.run = a.run AND b.pos = a.pos + g.n + 1
),
hidden AS (
    SELECT t.*, i, t.pos + i AS at FROM (SELECT *, unnest(generate_series(1, n)) AS i FROM trials) t
),
errors AS (
    SELECT h.measure, h.n, count(*) FILTER (WHERE i = 1) AS trials,
           avg(abs(v.value - (before + (after - before) * i / (n + 1)))) AS mean_error, avg(abs(v.value - before)) AS hold_error
    FROM hidden h JOIN v ON v.turbine_id = h.turbine_id AND v.measure = h.measure AND v.pos = h.at
    GROUP BY h.measure, h.n
)
SELECT m.measure, g.n AS gap_rows, coalesce(e.trials, 0) AS trials, e.mean_error, e.hold_error
FROM (VALUES ('wind_speed'), ('wind_direction'), ('power_output')) m(measure) CROSS JOIN gaps g
LEFT JOIN errors e ON e.measure = m.measure AND e.n = g.n
