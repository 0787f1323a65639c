-- (continues the clean-history CTE list) each clean row in the five one-minute-aligned five-minute windows holding it
, placed AS (
    SELECT date_trunc('minute', c."timestamp") - to_minutes(i) AS window_start, c.*
    FROM clean c, range(5) AS k(i)
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, location,
       avg(temperature_c) AS avg_temp, max(temperature_c) AS max_temp, min(temperature_c) AS min_temp,
       stddev_samp(temperature_c) AS temp_stddev,
       avg(humidity) AS avg_humidity, max(humidity) AS max_humidity, min(humidity) AS min_humidity,
       avg(pressure_mb) AS avg_pressure, max(pressure_mb) AS max_pressure, min(pressure_mb) AS min_pressure,
       avg(wind_kph) AS avg_wind, count(*) AS reading_count
FROM placed
GROUP BY window_start, location
