-- readings per place in each named range before the close of the period
SELECT r.time_range, c.location, count(*) AS reading_count
FROM clean c
JOIN (VALUES ('1h', 60), ('24h', 1440), ('7d', 10080), ('30d', 43200)) AS r(time_range, minutes)
  ON c."timestamp" >= TIMESTAMPTZ '2025-07-01 00:00:00+00:00' - to_minutes(r.minutes)
GROUP BY r.time_range, c.location
