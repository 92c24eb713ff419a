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
p AS (
    SELECT *, row_number() OVER (PARTITION BY turbine_id ORDER BY timestamp, power_output ASC NULLS LAST, wind_speed ASC NULLS LAST, wind_direction ASC NULLS LAST) AS pos,
           count(*) OVER (PARTITION BY turbine_id) AS n
    FROM g
),
a AS (
    SELECT *,
           last_value(power_output IGNORE NULLS) OVER wb AS av,
           last_value(CASE WHEN power_output IS NOT NULL THEN pos END IGNORE NULLS) OVER wb AS ap,
           first_value(power_output IGNORE NULLS) OVER wf AS bv,
           first_value(CASE WHEN power_output IS NOT NULL THEN pos END IGNORE NULLS) OVER wf AS bp,
           CASE WHEN pos = 1 THEN (power_output IS NULL)::INT
                ELSE ((power_output IS NULL) <> (lag(power_output) OVER w IS NULL))::INT END AS chg
    FROM p
    WINDOW w AS (PARTITION BY turbine_id ORDER BY pos),
           wb AS (PARTITION BY turbine_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           wf AS (PARTITION BY turbine_id ORDER BY pos ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
),
b AS (
    SELECT *,
           sum(chg) OVER (PARTITION BY turbine_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id,
           CASE WHEN power_output IS NULL THEN COALESCE(bp, n + 1) - COALESCE(ap, 0) - 1 ELSE 0 END AS run_length,
           CASE WHEN power_output IS NULL THEN COALESCE(av, bv) ELSE power_output END AS prev_value,
           CASE WHEN power_output IS NULL THEN COALESCE(bv, av) ELSE power_output END AS next_value
    FROM a
)
SELECT turbine_id, timestamp, power_output, run_id,
       CASE WHEN power_output IS NULL THEN pos - COALESCE(ap, 0) ELSE 0 END AS run_pos,
       run_length, prev_value, next_value,
       CASE WHEN power_output IS NULL THEN (next_value - prev_value) / (run_length + 1) END AS step
FROM b
