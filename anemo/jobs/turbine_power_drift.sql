-- Median power per turbine and half metre per second of wind: stored history and new readings.
WITH marks AS (
    SELECT turbine_id, max(timestamp) AS mark FROM stored_readings GROUP BY turbine_id
), sides AS (
    SELECT 'stored' AS side, turbine_id, wind_speed::DOUBLE AS wind, power_output::DOUBLE AS power FROM stored_readings
    UNION ALL
    SELECT 'new', r.turbine_id, r.wind_speed, r.power_output
    FROM raw_readings r LEFT JOIN marks m ON r.turbine_id = m.turbine_id
    WHERE r.turbine_id IS NOT NULL AND r.timestamp IS NOT NULL AND (m.mark IS NULL OR r.timestamp > m.mark)
), curves AS (
    SELECT side, turbine_id, floor(wind / 0.5) * 0.5 AS wind_bin, count(*) AS n, quantile_disc(power, 0.5) AS median
    FROM sides
    WHERE wind IS NOT NULL AND power IS NOT NULL AND NOT isnan(wind) AND NOT isnan(power)
    GROUP BY ALL
)
SELECT s.turbine_id, s.wind_bin, s.n AS stored_count, n.n AS new_count,
       s.median AS stored_power, n.median AS new_power, n.median - s.median AS change
FROM curves s JOIN curves n ON s.turbine_id = n.turbine_id AND s.wind_bin = n.wind_bin
WHERE s.side = 'stored' AND n.side = 'new'
