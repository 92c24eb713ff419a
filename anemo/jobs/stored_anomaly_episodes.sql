-- Chains of stored readings flagged anomalous, each one hour after the one before.
WITH days AS (
    SELECT turbine_id, timestamp::DATE AS date, avg(power_output::DOUBLE) AS mean, stddev_samp(power_output::DOUBLE) AS sd,
           min(power_output) AS low, max(power_output) AS high
    FROM stored_readings GROUP BY ALL
), flagged AS (
    SELECT r.turbine_id, r.timestamp, r.power_output
    FROM stored_readings r JOIN days d ON r.turbine_id = d.turbine_id AND r.timestamp::DATE = d.date
    WHERE coalesce(r.is_anomaly, abs(r.power_output::DOUBLE - d.mean) > 2 * d.sd AND d.low <> d.high, false)
), chained AS (
    SELECT *, timestamp - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY turbine_id, minute(timestamp), second(timestamp) ORDER BY timestamp) AS chain
    FROM flagged
)
SELECT turbine_id, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp, count(*) AS hours,
       min(power_output) AS min_power_output, max(power_output) AS max_power_output
FROM chained GROUP BY turbine_id, chain
