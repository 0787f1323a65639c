SELECT _id, location, "timestamp", metric, value
FROM (SELECT * FROM clean WHERE location IN (SELECT location FROM city_watchlist))
UNPIVOT (value FOR metric IN (temperature_c, humidity, pressure_mb, wind_kph))
