-- One training-history document per athlete (as of 2024-12-31): its parts in rank order, empty lists when none.
WITH rw AS (WITH files AS (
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
SELECT athlete_id, rank, workout_date, discipline, distance_miles, duration_minutes, avg_heart_rate, elevation_gain_m FROM (
    SELECT athlete_id,
           CAST(row_number() OVER (PARTITION BY athlete_id ORDER BY start_time DESC, activity_id, data_source) AS INTEGER) AS rank,
           CAST(start_time AS DATE) AS workout_date,
           CASE WHEN sport IS NULL THEN 'other' WHEN lower(sport) IN ('run', 'running') THEN 'running' WHEN lower(sport) IN ('ride', 'cycling') THEN 'cycling' WHEN lower(sport) IN ('swim', 'swimming') THEN 'swimming' WHEN lower(sport) IN ('walk', 'walking') THEN 'walking' WHEN lower(sport) IN ('hike', 'hiking') THEN 'hiking' WHEN lower(sport) IN ('strength', 'strength training') THEN 'strength' ELSE lower(sport) END AS discipline,
           round(total_distance_m / 1609.344 * 100) / 100 AS distance_miles,
           round(moving_time_s / 60.0 * 10) / 10 AS duration_minutes,
           round(coalesce(avg_heart_rate, 0.0)) AS avg_heart_rate,
           round(coalesce(total_elevation_gain_m, 0.0)) AS elevation_gain_m
    FROM unified WHERE start_time IS NOT NULL)
WHERE rank <= 6),
wv AS (WITH files AS (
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
), weekly AS (
    SELECT athlete_id, CAST(date_trunc('week', CAST(start_time AS DATE)) AS DATE) AS week_start, count(*) AS session_count,
           round(CAST(sum(CAST(coalesce(total_distance_m, 0.0) AS DECIMAL(38, 9))) AS DOUBLE) / 1609.344 * 10) / 10 AS total_miles,
           round(CAST(sum(CAST(coalesce(moving_time_s, 0.0) AS DECIMAL(38, 9))) AS DOUBLE) / 3600.0 * 10) / 10 AS total_hours
    FROM unified WHERE start_time >= TIMESTAMP '2024-10-08 00:00:00' GROUP BY ALL
)
SELECT athlete_id, rank, week_start, session_count, total_miles, total_hours FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY athlete_id ORDER BY week_start DESC) AS INTEGER) AS rank FROM weekly)
WHERE rank <= 8),
ts AS (WITH files AS (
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
), mix AS (
    SELECT athlete_id, discipline FROM (
        SELECT athlete_id, discipline, row_number() OVER (PARTITION BY athlete_id ORDER BY n DESC, discipline) AS rk
        FROM (SELECT athlete_id, CASE WHEN sport IS NULL THEN 'other' WHEN lower(sport) IN ('run', 'running') THEN 'running' WHEN lower(sport) IN ('ride', 'cycling') THEN 'cycling' WHEN lower(sport) IN ('swim', 'swimming') THEN 'swimming' WHEN lower(sport) IN ('walk', 'walking') THEN 'walking' WHEN lower(sport) IN ('hike', 'hiking') THEN 'hiking' WHEN lower(sport) IN ('strength', 'strength training') THEN 'strength' ELSE lower(sport) END AS discipline, count(*) AS n FROM unified
              WHERE start_time >= TIMESTAMP '2024-10-02 00:00:00' GROUP BY ALL))
    WHERE rk <= 3
), recent AS (
    SELECT u.*, CASE WHEN u.sport IS NULL THEN 'other' WHEN lower(u.sport) IN ('run', 'running') THEN 'running' WHEN lower(u.sport) IN ('ride', 'cycling') THEN 'cycling' WHEN lower(u.sport) IN ('swim', 'swimming') THEN 'swimming' WHEN lower(u.sport) IN ('walk', 'walking') THEN 'walking' WHEN lower(u.sport) IN ('hike', 'hiking') THEN 'hiking' WHEN lower(u.sport) IN ('strength', 'strength training') THEN 'strength' ELSE lower(u.sport) END AS discipline FROM unified u WHERE u.start_time >= TIMESTAMP '2024-11-05 00:00:00'
), weekly AS (
    SELECT r.athlete_id, CAST(date_trunc('week', CAST(r.start_time AS DATE)) AS DATE) AS week_start, r.discipline, count(*) AS session_count,
           round(CAST(sum(CAST(coalesce(total_distance_m, 0.0) AS DECIMAL(38, 9))) AS DOUBLE) / 1609.344 * 10) / 10 AS total_miles,
           round(CAST(sum(CAST(coalesce(moving_time_s, 0.0) AS DECIMAL(38, 9))) AS DOUBLE) / 3600.0 * 10) / 10 AS total_hours
    FROM recent r SEMI JOIN mix m ON r.athlete_id = m.athlete_id AND r.discipline = m.discipline
    GROUP BY ALL
)
SELECT athlete_id, rank, week_start, discipline, session_count, total_miles, total_hours FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY athlete_id ORDER BY week_start DESC, discipline) AS INTEGER) AS rank FROM weekly)
WHERE rank <= 18),
sm AS (WITH files AS (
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
), counts AS (
    SELECT athlete_id, CASE WHEN sport IS NULL THEN 'other' WHEN lower(sport) IN ('run', 'running') THEN 'running' WHEN lower(sport) IN ('ride', 'cycling') THEN 'cycling' WHEN lower(sport) IN ('swim', 'swimming') THEN 'swimming' WHEN lower(sport) IN ('walk', 'walking') THEN 'walking' WHEN lower(sport) IN ('hike', 'hiking') THEN 'hiking' WHEN lower(sport) IN ('strength', 'strength training') THEN 'strength' ELSE lower(sport) END AS discipline, count(*) AS session_count
    FROM unified WHERE start_time >= TIMESTAMP '2024-10-02 00:00:00' GROUP BY ALL
)
SELECT athlete_id, rank, discipline, session_count FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY athlete_id ORDER BY session_count DESC, discipline) AS INTEGER) AS rank FROM counts)
WHERE rank <= 5),
tc AS (WITH files AS (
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
), weekly AS (
    SELECT athlete_id, CAST(date_trunc('week', CAST(start_time AS DATE)) AS DATE) AS week_start, count(*) AS session_count,
           round(CAST(sum(CAST(coalesce(total_distance_m, 0.0) AS DECIMAL(38, 9))) AS DOUBLE) / 1609.344 * 10) / 10 AS total_miles,
           round(CAST(sum(CAST(coalesce(moving_time_s, 0.0) AS DECIMAL(38, 9))) AS DOUBLE) / 3600.0 * 10) / 10 AS total_hours
    FROM unified WHERE start_time >= TIMESTAMP '2024-10-08 00:00:00' GROUP BY ALL
), summary AS (
    SELECT athlete_id, count(*) AS weeks_observed,
           round(sum(session_count) * 10.0 / count(*)) / 10 AS avg_sessions_per_week,
           max(total_miles) AS max_weekly_miles,
           round(sum(round(total_miles * 10)) / count(*)) / 10 AS avg_weekly_miles,
           round(sum(round(total_hours * 10)) / count(*)) / 10 AS avg_weekly_hours
    FROM weekly GROUP BY athlete_id
)
SELECT a.athlete_id, coalesce(weeks_observed, 0) AS weeks_observed, coalesce(avg_sessions_per_week, 0.0) AS avg_sessions_per_week,
       coalesce(max_weekly_miles, 0.0) AS max_weekly_miles, coalesce(avg_weekly_miles, 0.0) AS avg_weekly_miles,
       coalesce(avg_weekly_hours, 0.0) AS avg_weekly_hours
FROM (SELECT DISTINCT athlete_id FROM unified) a LEFT JOIN summary s ON a.athlete_id = s.athlete_id),
rw_lists AS (SELECT athlete_id, list(struct_pack(workout_date := workout_date, discipline := discipline, distance_miles := distance_miles, duration_minutes := duration_minutes, avg_heart_rate := avg_heart_rate, elevation_gain_m := elevation_gain_m) ORDER BY rank) AS items FROM rw GROUP BY athlete_id),
wv_lists AS (SELECT athlete_id, list(struct_pack(week_start := week_start, session_count := session_count, total_miles := total_miles, total_hours := total_hours) ORDER BY rank) AS items FROM wv GROUP BY athlete_id),
ts_lists AS (SELECT athlete_id, list(struct_pack(week_start := week_start, discipline := discipline, session_count := session_count, total_miles := total_miles, total_hours := total_hours) ORDER BY rank) AS items FROM ts GROUP BY athlete_id),
sm_lists AS (SELECT athlete_id, list(struct_pack(discipline := discipline, session_count := session_count) ORDER BY rank) AS items FROM sm GROUP BY athlete_id)
SELECT tc.athlete_id,
       coalesce(rw_lists.items, CAST([] AS STRUCT(workout_date DATE, discipline VARCHAR, distance_miles DOUBLE, duration_minutes DOUBLE, avg_heart_rate DOUBLE, elevation_gain_m DOUBLE)[])) AS recent_workouts,
       coalesce(wv_lists.items, CAST([] AS STRUCT(week_start DATE, session_count BIGINT, total_miles DOUBLE, total_hours DOUBLE)[])) AS weekly_volume_overall,
       coalesce(ts_lists.items, CAST([] AS STRUCT(week_start DATE, discipline VARCHAR, session_count BIGINT, total_miles DOUBLE, total_hours DOUBLE)[])) AS weekly_volume_by_top_sport,
       coalesce(sm_lists.items, CAST([] AS STRUCT(discipline VARCHAR, session_count BIGINT)[])) AS sport_mix,
       struct_pack(weeks_observed := tc.weeks_observed, avg_sessions_per_week := tc.avg_sessions_per_week,
                   max_weekly_miles := tc.max_weekly_miles, avg_weekly_miles := tc.avg_weekly_miles,
                   avg_weekly_hours := tc.avg_weekly_hours) AS consistency
FROM tc
LEFT JOIN rw_lists ON rw_lists.athlete_id = tc.athlete_id
LEFT JOIN wv_lists ON wv_lists.athlete_id = tc.athlete_id
LEFT JOIN ts_lists ON ts_lists.athlete_id = tc.athlete_id
LEFT JOIN sm_lists ON sm_lists.athlete_id = tc.athlete_id
