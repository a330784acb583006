-- First page (50 rows) of each athlete's feed activities, newest local start first.
WITH f AS (WITH items AS (
    SELECT athlete_id, source_path, u.pos, u.a
    FROM feed_pages,
         LATERAL (SELECT unnest(raw_activities) AS a, unnest(range(1, len(raw_activities) + 1)) AS pos) AS u
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY athlete_id, a.id ORDER BY source_path, pos) AS rk
    FROM items WHERE a IS NOT NULL AND a.id IS NOT NULL
)
SELECT athlete_id, a.id AS id, a.name AS name, a.start_date_local AS start_date_local, a.type AS type,
       a.distance AS distance, a.moving_time AS moving_time, a.elapsed_time AS elapsed_time,
       a.total_elevation_gain AS total_elevation_gain, a.end_latlng AS end_latlng, a.max_speed AS max_speed,
       a.average_speed AS average_speed,
       CASE WHEN a.has_heartrate THEN a.average_heartrate END AS average_heartrate,
       CASE WHEN a.has_heartrate THEN a.max_heartrate END AS max_heartrate,
       a.map.summary_polyline AS summary_polyline
FROM ranked WHERE rk = 1), s AS (
    SELECT athlete_id, id, name, start_date_local, type, distance, moving_time, elapsed_time, total_elevation_gain, max_speed, average_speed, average_heartrate, max_heartrate,
           TRY_CAST(replace(regexp_extract(start_date_local, '^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)', 1), 'T', ' ') AS TIMESTAMP) AS local_start
    FROM f
), r AS (
    SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY local_start DESC NULLS LAST, id ASC NULLS LAST, "name" ASC NULLS LAST, "start_date_local" ASC NULLS LAST, "type" ASC NULLS LAST, "distance" ASC NULLS LAST, "moving_time" ASC NULLS LAST, "elapsed_time" ASC NULLS LAST, "total_elevation_gain" ASC NULLS LAST, "max_speed" ASC NULLS LAST, "average_speed" ASC NULLS LAST, "average_heartrate" ASC NULLS LAST, "max_heartrate" ASC NULLS LAST) AS rank,
           count(*) OVER (PARTITION BY athlete_id) AS total
    FROM s
)
SELECT athlete_id, CAST(rank AS INTEGER) AS rank, total, CAST(least(50, total) AS INTEGER) AS returned, id, name, start_date_local, type, distance, moving_time, elapsed_time, total_elevation_gain, max_speed, average_speed, average_heartrate, max_heartrate
FROM r WHERE rank <= 50
