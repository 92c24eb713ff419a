WITH s AS (
SELECT turbine_id, CAST(timezone('UTC', timestamp) AS DATE) AS date,
       CAST(min(power_output) AS DOUBLE) AS min_power_output,
       CAST(max(power_output) AS DOUBLE) AS max_power_output,
       CAST(sum(power_output) AS DECIMAL(38,10)) / CAST(count(power_output) AS DECIMAL(38,0)) AS avg_power_output,
       stddev_samp(CAST(power_output AS DOUBLE)) AS stddev_power_output
FROM stored_readings GROUP BY turbine_id, CAST(timezone('UTC', timestamp) AS DATE)
),
j AS (SELECT COALESCE(s.turbine_id, t.turbine_id) AS turbine_id, COALESCE(s.date, t.date) AS date, s.turbine_id IS NOT NULL AS in_s, t.turbine_id IS NOT NULL AS in_t,
       (CAST(round(CAST(s.min_power_output AS DECIMAL(38,10)), 2) AS DECIMAL(20,2)) IS DISTINCT FROM CAST(t.min_power_output AS DECIMAL(20,2)))::INT AS d_min,
       (CAST(round(CAST(s.max_power_output AS DECIMAL(38,10)), 2) AS DECIMAL(20,2)) IS DISTINCT FROM CAST(t.max_power_output AS DECIMAL(20,2)))::INT AS d_max,
       (CAST(round(CAST(s.avg_power_output AS DECIMAL(38,10)), 2) AS DECIMAL(20,2)) IS DISTINCT FROM CAST(t.avg_power_output AS DECIMAL(20,2)))::INT AS d_avg,
       (CAST(round(CAST(s.stddev_power_output AS DECIMAL(38,10)), 2) AS DECIMAL(20,2)) IS DISTINCT FROM CAST(t.stddev_power_output AS DECIMAL(20,2)))::INT AS d_stddev
    FROM s FULL JOIN stored_summaries t ON t.turbine_id = s.turbine_id AND t.date = s.date)
SELECT turbine_id, date,
       CASE WHEN NOT in_t THEN 'missing_summary' WHEN NOT in_s THEN 'orphan_summary' ELSE 'differs' END AS status,
       CAST(CASE WHEN NOT in_t OR NOT in_s THEN 4 ELSE d_min + d_max + d_avg + d_stddev END AS INTEGER) AS differing
FROM j WHERE NOT in_t OR NOT in_s OR d_min + d_max + d_avg + d_stddev > 0
