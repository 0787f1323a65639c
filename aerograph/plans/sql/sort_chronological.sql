SELECT row_number() OVER (ORDER BY "timestamp", _id) AS position,
       _id, "timestamp", location, temperature_c, humidity, pressure_mb, wind_kph, condition
FROM clean
