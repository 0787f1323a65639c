-- (continues the clean-history CTE list) every valid logged request: per distinct selected place, the clean rows at or after its cutoff
, asked AS (
    SELECT request_id, requested_at - to_minutes(CASE time_range WHEN '1h' THEN 60 WHEN '24h' THEN 1440
                                                      WHEN '7d' THEN 10080 ELSE 43200 END) AS cutoff,
           unnest(list_distinct(locations)) AS location
    FROM view_requests
    WHERE time_range IN ('1h', '24h', '7d', '30d') AND len(locations) > 0
)
SELECT a.request_id, a.location, count(*) AS reading_count,
       min(c."timestamp") AS first_timestamp, max(c."timestamp") AS last_timestamp
FROM asked a JOIN clean c ON c.location = a.location AND c."timestamp" >= a.cutoff
GROUP BY a.request_id, a.location
