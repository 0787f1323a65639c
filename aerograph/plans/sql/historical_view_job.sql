-- the selected places' clean rows of the last hour before the close of the period, numbered oldest first
SELECT row_number() OVER (ORDER BY "timestamp", _id) AS position,
       _id, "timestamp", location, temperature_c, humidity, pressure_mb, wind_kph, condition
FROM clean
WHERE "timestamp" >= TIMESTAMPTZ '2025-07-01 00:00:00+00:00' - INTERVAL 60 MINUTE
  AND location IN (SELECT location FROM city_watchlist)
