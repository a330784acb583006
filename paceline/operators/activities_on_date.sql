-- Unified activities of 2024-06-01 per athlete in start order.
WITH files AS (
    SELECT athlete_id, sessions,
           regexp_extract(regexp_extract(source_path, '([^/]*)$', 1), '^(.+?)(\.[^.]*)?$', 1) AS stem
    FROM fit_files
    WHERE file_id.type = 'activity' AND size_bytes > 0 AND decode_error IS NULL
), device AS (
    SELECT athlete_id,
           CASE WHEN regexp_extract(stem, '_(\d+)$', 1) <> '' THEN regexp_extract(stem, '_(\d+)$', 1) ELSE stem END AS activity_id,
           'garmin' AS data_source,
           CAST(NULL AS VARCHAR) AS name,
           lower(list_filter(list_transform(sessions, lambda s: s.sport), lambda x: x IS NOT NULL)[-1]) AS sport,
           CAST(timezone('UTC', list_filter(list_transform(sessions, lambda s: s.start_time), lambda x: x IS NOT NULL)[-1]) AS TIMESTAMP) AS start_time,
           CAST(list_filter(list_transform(sessions, lambda s: s.total_distance), lambda x: x IS NOT NULL)[-1] AS DOUBLE) AS total_distance_m,
           CAST(list_filter(list_transform(sessions, lambda s: s.total_timer_time), lambda x: x IS NOT NULL)[-1] AS DOUBLE) AS moving_time_s,
           CAST(list_filter(list_transform(sessions, lambda s: s.total_elapsed_time), lambda x: x IS NOT NULL)[-1] AS DOUBLE) AS elapsed_time_s,
           CAST(list_filter(list_transform(sessions, lambda s: s.total_ascent), lambda x: x IS NOT NULL)[-1] AS DOUBLE) AS total_elevation_gain_m,
           CAST(list_filter(list_transform(sessions, lambda s: s.avg_heart_rate), lambda x: x IS NOT NULL)[-1] AS DOUBLE) AS avg_heart_rate,
           CAST(list_filter(list_transform(sessions, lambda s: s.max_heart_rate), lambda x: x IS NOT NULL)[-1] AS DOUBLE) AS max_heart_rate,
           CAST(list_filter(list_transform(sessions, lambda s: s.avg_speed), lambda x: x IS NOT NULL)[-1] AS DOUBLE) AS avg_speed_ms,
           CAST(list_filter(list_transform(sessions, lambda s: s.max_speed), lambda x: x IS NOT NULL)[-1] AS DOUBLE) AS max_speed_ms,
           CAST(list_filter(list_transform(sessions, lambda s: s.total_calories), lambda x: x IS NOT NULL)[-1] AS DOUBLE) AS total_calories,
           CAST(list_filter(list_transform(sessions, lambda s: s.avg_cadence), lambda x: x IS NOT NULL)[-1] AS DOUBLE) AS avg_cadence
    FROM files
), items AS (
    SELECT athlete_id, source_path, u.pos, u.a
    FROM feed_pages,
         LATERAL (SELECT unnest(raw_activities) AS a, unnest(range(1, len(raw_activities) + 1)) AS pos) AS u
), feed AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY athlete_id, a.id ORDER BY source_path, pos) AS rk
        FROM items WHERE a IS NOT NULL AND a.id IS NOT NULL) WHERE rk = 1
), feed_rows AS (
    SELECT athlete_id, CAST(a.id AS VARCHAR) AS activity_id, 'strava' AS data_source, a.name AS name, lower(a.type) AS sport,
           TRY_CAST(replace(regexp_extract(a.start_date_local, '^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)', 1), 'T', ' ') AS TIMESTAMP) AS start_time,
           CAST(a.distance AS DOUBLE) AS total_distance_m, CAST(a.moving_time AS DOUBLE) AS moving_time_s,
           CAST(a.elapsed_time AS DOUBLE) AS elapsed_time_s, CAST(a.total_elevation_gain AS DOUBLE) AS total_elevation_gain_m,
           CASE WHEN a.has_heartrate THEN a.average_heartrate END AS avg_heart_rate,
           CASE WHEN a.has_heartrate THEN a.max_heartrate END AS max_heart_rate,
           a.average_speed AS avg_speed_ms, a.max_speed AS max_speed_ms,
           CAST(NULL AS DOUBLE) AS total_calories, CAST(NULL AS DOUBLE) AS avg_cadence
    FROM feed
), candidates AS (
    SELECT * FROM device UNION ALL BY NAME SELECT * FROM feed_rows
), unified AS (
    SELECT athlete_id, activity_id, data_source, name, sport, start_time, total_distance_m, moving_time_s, elapsed_time_s,
           total_elevation_gain_m, avg_heart_rate, max_heart_rate, avg_speed_ms, max_speed_ms, total_calories, avg_cadence
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY athlete_id, CAST(start_time AS DATE), lower(coalesce(sport, 'unknown')), round(coalesce(moving_time_s, 0.0) / 300.0)
            ORDER BY CASE WHEN data_source = 'strava' THEN 0 ELSE 1 END, start_time NULLS LAST, activity_id NULLS LAST, data_source
        ) AS keep_rank
        FROM candidates)
    WHERE keep_rank = 1
)
SELECT athlete_id, CAST(row_number() OVER (PARTITION BY athlete_id ORDER BY start_time, activity_id, data_source) AS INTEGER) AS rank,
       activity_id, data_source, name, sport, start_time, total_distance_m, moving_time_s, avg_heart_rate
FROM unified WHERE CAST(start_time AS DATE) = DATE '2024-06-01'
