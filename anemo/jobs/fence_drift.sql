WITH r AS (
    SELECT regexp_extract(source_file, 'readings/(\d{4}-\d{2}-\d{2})/', 1) AS delivery_day,
           CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END AS wind_speed,
           CASE WHEN isnan(wind_direction) THEN NULL ELSE wind_direction END AS wind_direction,
           CASE WHEN isnan(power_output) THEN NULL ELSE power_output END AS power_output
    FROM raw_readings
    WHERE turbine_id IS NOT NULL AND timestamp IS NOT NULL
),
day_long AS (
    SELECT delivery_day, 'wind_speed' AS measure, wind_speed AS value FROM r WHERE wind_speed IS NOT NULL AND delivery_day <> ''
    UNION ALL SELECT delivery_day, 'wind_direction', wind_direction FROM r WHERE wind_direction IS NOT NULL AND delivery_day <> ''
    UNION ALL SELECT delivery_day, 'power_output', power_output FROM r WHERE power_output IS NOT NULL AND delivery_day <> ''
),
day_cum AS (
    SELECT delivery_day, measure, value,
           sum(c) OVER (PARTITION BY delivery_day, measure ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upto,
           sum(c) OVER (PARTITION BY delivery_day, measure) AS n
    FROM (SELECT delivery_day, measure, value, count(*) AS c FROM day_long GROUP BY ALL)
),
day_q AS (
    SELECT delivery_day, measure,
           min(value) FILTER (WHERE upto >= 0.25 * n) AS q1,
           min(value) FILTER (WHERE upto >= 0.75 * n) AS q3
    FROM day_cum GROUP BY delivery_day, measure
),
store_long AS (
    SELECT 'wind_speed' AS measure, CAST(wind_speed AS DOUBLE) AS value FROM stored_readings WHERE wind_speed IS NOT NULL
    UNION ALL SELECT 'wind_direction', CAST(wind_direction AS DOUBLE) FROM stored_readings WHERE wind_direction IS NOT NULL
    UNION ALL SELECT 'power_output', CAST(power_output AS DOUBLE) FROM stored_readings WHERE power_output IS NOT NULL
),
store_cum AS (
    SELECT measure, value,
           sum(c) OVER (PARTITION BY measure ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upto,
           sum(c) OVER (PARTITION BY measure) AS n
    FROM (SELECT measure, value, count(*) AS c FROM store_long GROUP BY ALL)
),
store_q AS (
    SELECT measure,
           min(value) FILTER (WHERE upto >= 0.25 * n) AS q1,
           min(value) FILTER (WHERE upto >= 0.75 * n) AS q3
    FROM store_cum GROUP BY measure
),
fences AS (
    SELECT d.delivery_day, d.measure,
           d.q1 - 1.5 * (d.q3 - d.q1) AS day_lower, d.q3 + 1.5 * (d.q3 - d.q1) AS day_upper,
           s.q1 - 1.5 * (s.q3 - s.q1) AS store_lower, s.q3 + 1.5 * (s.q3 - s.q1) AS store_upper
    FROM day_q d JOIN store_q s ON s.measure = d.measure
),
counts AS (
    SELECT l.delivery_day, l.measure,
           count(*) FILTER (WHERE l.value < f.day_lower OR l.value > f.day_upper) AS day_masked,
           count(*) FILTER (WHERE l.value < f.store_lower OR l.value > f.store_upper) AS store_masked
    FROM day_long l JOIN fences f ON f.delivery_day = l.delivery_day AND f.measure = l.measure
    GROUP BY l.delivery_day, l.measure
)
SELECT f.delivery_day, f.measure, f.day_lower, f.day_upper, f.store_lower, f.store_upper,
       COALESCE(c.day_masked, 0) AS day_masked, COALESCE(c.store_masked, 0) AS store_masked
FROM fences f LEFT JOIN counts c ON c.delivery_day = f.delivery_day AND c.measure = f.measure
