-- the last hour before the close of the period, future rows included
SELECT _id, "timestamp", location, temperature_c, humidity, pressure_mb, wind_kph, condition FROM clean
WHERE "timestamp" >= TIMESTAMPTZ '2025-07-01 00:00:00+00:00' - INTERVAL 60 MINUTE
