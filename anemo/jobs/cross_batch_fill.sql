WITH marks AS (
    SELECT turbine_id, max(timestamp) AS latest_timestamp FROM stored_readings GROUP BY turbine_id
),
r AS (
    SELECT x.timestamp, x.turbine_id,
           CASE WHEN isnan(x.wind_speed) THEN NULL ELSE x.wind_speed END AS wind_speed,
           CASE WHEN isnan(x.wind_direction) THEN NULL ELSE x.wind_direction END AS wind_direction,
           CASE WHEN isnan(x.power_output) THEN NULL ELSE x.power_output END AS power_output
    FROM raw_readings x LEFT JOIN marks m ON m.turbine_id = x.turbine_id
    WHERE x.turbine_id IS NOT NULL AND x.timestamp IS NOT NULL
      AND (m.latest_timestamp IS NULL OR x.timestamp > m.latest_timestamp)
),
spans AS (
    SELECT turbine_id, min(timestamp) AS f, max(timestamp) AS l FROM r GROUP BY turbine_id
),
grid AS (
    SELECT turbine_id, unnest(generate_series(f, l, INTERVAL 1 HOUR)) AS timestamp FROM spans
),
g AS (
    SELECT grid.timestamp, grid.turbine_id, r.wind_speed, r.wind_direction, r.power_output, FALSE AS anchor
    FROM grid LEFT JOIN r ON r.turbine_id = grid.turbine_id AND r.timestamp = grid.timestamp
),
anchors AS (
    SELECT s.timestamp, s.turbine_id, CAST(s.wind_speed AS DOUBLE) AS wind_speed,
           CAST(s.wind_direction AS DOUBLE) AS wind_direction, CAST(s.power_output AS DOUBLE) AS power_output, TRUE AS anchor
    FROM stored_readings s JOIN marks m ON m.turbine_id = s.turbine_id AND m.latest_timestamp = s.timestamp
    WHERE s.turbine_id IN (SELECT turbine_id FROM spans)
),
gh AS (
    SELECT * FROM g UNION ALL SELECT * FROM anchors
),
alone_pos AS (
    SELECT *, row_number() OVER (PARTITION BY turbine_id ORDER BY timestamp, power_output ASC NULLS LAST, wind_speed ASC NULLS LAST, wind_direction ASC NULLS LAST) AS pos FROM g
),
alone AS (
    SELECT *,
           CASE WHEN power_output IS NOT NULL THEN power_output
                WHEN ap IS NOT NULL AND bp IS NOT NULL THEN av + (bv - av) * (pos - ap) / (bp - ap)
                WHEN ap IS NOT NULL THEN av
                ELSE bv END AS filled
    FROM (
        SELECT *,
               last_value(power_output IGNORE NULLS) OVER wb AS av,
               last_value(CASE WHEN power_output IS NOT NULL THEN pos END IGNORE NULLS) OVER wb AS ap,
               first_value(power_output IGNORE NULLS) OVER wf AS bv,
               first_value(CASE WHEN power_output IS NOT NULL THEN pos END IGNORE NULLS) OVER wf AS bp
        FROM alone_pos
        WINDOW wb AS (PARTITION BY turbine_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
               wf AS (PARTITION BY turbine_id ORDER BY pos ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
    )
),
hist_pos AS (
    SELECT *, row_number() OVER (PARTITION BY turbine_id ORDER BY timestamp, power_output ASC NULLS LAST, wind_speed ASC NULLS LAST, wind_direction ASC NULLS LAST) AS pos FROM gh
),
hist AS (
    SELECT *,
           CASE WHEN power_output IS NOT NULL THEN power_output
                WHEN ap IS NOT NULL AND bp IS NOT NULL THEN av + (bv - av) * (pos - ap) / (bp - ap)
                WHEN ap IS NOT NULL THEN av
                ELSE bv END AS filled
    FROM (
        SELECT *,
               last_value(power_output IGNORE NULLS) OVER wb AS av,
               last_value(CASE WHEN power_output IS NOT NULL THEN pos END IGNORE NULLS) OVER wb AS ap,
               first_value(power_output IGNORE NULLS) OVER wf AS bv,
               first_value(CASE WHEN power_output IS NOT NULL THEN pos END IGNORE NULLS) OVER wf AS bp
        FROM hist_pos
        WINDOW wb AS (PARTITION BY turbine_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
               wf AS (PARTITION BY turbine_id ORDER BY pos ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
    )
),
obs AS (SELECT turbine_id, timestamp, min(power_output) AS observed FROM g GROUP BY ALL),
a AS (SELECT turbine_id, timestamp, min(filled) AS batch_fill FROM alone GROUP BY ALL),
h AS (SELECT turbine_id, timestamp, min(filled) AS history_fill FROM hist WHERE NOT anchor GROUP BY ALL)
SELECT obs.turbine_id, obs.timestamp, obs.observed,
       coalesce(obs.observed, a.batch_fill) AS batch_fill, coalesce(obs.observed, h.history_fill) AS history_fill
FROM obs JOIN a USING (turbine_id, timestamp) JOIN h USING (turbine_id, timestamp)
