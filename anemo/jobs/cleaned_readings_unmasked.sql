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
gi_pos AS (
    SELECT *, row_number() OVER (PARTITION BY turbine_id ORDER BY timestamp, power_output ASC NULLS LAST, wind_speed ASC NULLS LAST, wind_direction ASC NULLS LAST) AS pos FROM g
),
gi AS (
    SELECT *,
           last_value(wind_speed IGNORE NULLS) OVER wb AS av_wind_speed,
           last_value(CASE WHEN wind_speed IS NOT NULL THEN pos END IGNORE NULLS) OVER wb AS ap_wind_speed,
           first_value(wind_speed IGNORE NULLS) OVER wf AS bv_wind_speed,
           first_value(CASE WHEN wind_speed IS NOT NULL THEN pos END IGNORE NULLS) OVER wf AS bp_wind_speed,
           last_value(wind_direction IGNORE NULLS) OVER wb AS av_wind_direction,
           last_value(CASE WHEN wind_direction IS NOT NULL THEN pos END IGNORE NULLS) OVER wb AS ap_wind_direction,
           first_value(wind_direction IGNORE NULLS) OVER wf AS bv_wind_direction,
           first_value(CASE WHEN wind_direction IS NOT NULL THEN pos END IGNORE NULLS) OVER wf AS bp_wind_direction,
           last_value(power_output IGNORE NULLS) OVER wb AS av_power_output,
           last_value(CASE WHEN power_output IS NOT NULL THEN pos END IGNORE NULLS) OVER wb AS ap_power_output,
           first_value(power_output IGNORE NULLS) OVER wf AS bv_power_output,
           first_value(CASE WHEN power_output IS NOT NULL THEN pos END IGNORE NULLS) OVER wf AS bp_power_output
    FROM gi_pos
    WINDOW wb AS (PARTITION BY turbine_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           wf AS (PARTITION BY turbine_id ORDER BY pos ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
),
c AS (
    SELECT timestamp, turbine_id, CASE WHEN wind_speed IS NOT NULL THEN wind_speed
         WHEN ap_wind_speed IS NOT NULL AND bp_wind_speed IS NOT NULL THEN av_wind_speed + (bv_wind_speed - av_wind_speed) * (pos - ap_wind_speed) / (bp_wind_speed - ap_wind_speed)
         WHEN ap_wind_speed IS NOT NULL THEN av_wind_speed
         ELSE bv_wind_speed END AS wind_speed, CASE WHEN wind_direction IS NOT NULL THEN wind_direction
         WHEN ap_wind_direction IS NOT NULL AND bp_wind_direction IS NOT NULL THEN av_wind_direction + (bv_wind_direction - av_wind_direction) * (pos - ap_wind_direction) / (bp_wind_direction - ap_wind_direction)
         WHEN ap_wind_direction IS NOT NULL THEN av_wind_direction
         ELSE bv_wind_direction END AS wind_direction, CASE WHEN power_output IS NOT NULL THEN power_output
         WHEN ap_power_output IS NOT NULL AND bp_power_output IS NOT NULL THEN av_power_output + (bv_power_output - av_power_output) * (pos - ap_power_output) / (bp_power_output - ap_power_output)
         WHEN ap_power_output IS NOT NULL THEN av_power_output
         ELSE bv_power_output END AS power_output FROM gi
)
SELECT timestamp, turbine_id, wind_speed, wind_direction, power_output FROM c
