WITH marks AS (SELECT turbine_id, max(timestamp) AS latest_timestamp FROM stored_readings GROUP BY turbine_id)
SELECT x.turbine_id, max(m.latest_timestamp) AS mark,
       count(*) FILTER (WHERE x.timestamp IS NOT NULL AND (m.latest_timestamp IS NULL OR x.timestamp > m.latest_timestamp)) AS new_rows,
       count(*) FILTER (WHERE x.timestamp <= m.latest_timestamp) AS skipped_rows,
       count(*) FILTER (WHERE x.timestamp IS NOT NULL AND TRY_CAST(regexp_extract(x.source_file, 'readings/(\d{4}-\d{2}-\d{2})/', 1) AS DATE) > CAST(timezone('UTC', x.timestamp) AS DATE)) AS late_filed
FROM raw_readings x LEFT JOIN marks m ON m.turbine_id = x.turbine_id
WHERE x.turbine_id IS NOT NULL GROUP BY x.turbine_id
