-- Greatest gap between the cumulative shares of a turbine's values and of the fleet's.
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
fleet AS (
    SELECT measure, value, cume_dist() OVER (PARTITION BY measure ORDER BY value) AS upto,
           (rank() OVER (PARTITION BY measure ORDER BY value) - 1) / count(*) OVER (PARTITION BY measure) AS below
    FROM v
),
shares AS (SELECT DISTINCT measure, value, upto, below FROM fleet),
own AS (
    SELECT turbine_id, measure, value, cume_dist() OVER w AS upto,
           (rank() OVER w - 1) / count(*) OVER (PARTITION BY turbine_id, measure) AS below
    FROM v WINDOW w AS (PARTITION BY turbine_id, measure ORDER BY value)
),
fleet_quartiles AS (
    SELECT measure, quantile_disc(value, 0.25) AS q1, quantile_disc(value, 0.75) AS q3 FROM v GROUP BY measure
),
own_quartiles AS (
    SELECT turbine_id, measure, quantile_disc(value, 0.25) AS q1, quantile_disc(value, 0.75) AS q3 FROM v GROUP BY turbine_id, measure
)
SELECT o.turbine_id, o.measure, count(*) AS readings,
       max(greatest(abs(o.upto - s.upto), abs(o.below - s.below))) AS distance,
       count(*) FILTER (WHERE o.value < f.q1 - 1.5 * (f.q3 - f.q1) OR o.value > f.q3 + 1.5 * (f.q3 - f.q1)) AS masked,
       count(*) FILTER (WHERE o.value < t.q1 - 1.5 * (t.q3 - t.q1) OR o.value > t.q3 + 1.5 * (t.q3 - t.q1)) AS own_masked
FROM own o
JOIN shares s ON s.measure = o.measure AND s.value = o.value
JOIN fleet_quartiles f ON f.measure = o.measure
JOIN own_quartiles t ON t.turbine_id = o.turbine_id AND t.measure = o.measure
GROUP BY o.turbine_id, o.measure
