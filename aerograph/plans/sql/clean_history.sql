-- the clean history: a usable instant (native time, else strict ISO text, no zone meaning UTC)
-- and all four metrics as decimal numbers
WITH timed AS (
    SELECT _id, location, condition, temperature_c AS t_txt, humidity AS h_txt, pressure_mb AS p_txt,
           wind_kph AS w_txt,
           CASE
               WHEN timestamp_native IS NOT NULL THEN timestamp_native
               WHEN regexp_full_match(timestamp_text,
                    '(\d{4}-\d{2}-\d{2})(?:[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?')
               THEN try_cast(
                    regexp_extract(timestamp_text, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' ||
                    coalesce(nullif(regexp_extract(timestamp_text,
                        '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)', 1), ''), '00:00:00') ||
                    coalesce(nullif(regexp_extract(timestamp_text, '\d([+-]\d{2}:\d{2})$', 1), ''), '+00:00')
                    AS TIMESTAMPTZ)
           END AS ts
    FROM stored_readings
),
numbers AS (
    SELECT _id, ts AS "timestamp", location,
           try_cast(regexp_extract(t_txt, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) AS temperature_c,
           try_cast(regexp_extract(h_txt, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) AS humidity,
           try_cast(regexp_extract(p_txt, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) AS pressure_mb,
           try_cast(regexp_extract(w_txt, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) AS wind_kph,
           condition
    FROM timed
    WHERE ts IS NOT NULL
),
clean AS (
    SELECT * FROM numbers
    WHERE isfinite(temperature_c) AND isfinite(humidity) AND isfinite(pressure_mb) AND isfinite(wind_kph)
)
