-- Ledger of processed stored runs: latest landing time of the run's detail file and its lap count.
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
FROM ranked WHERE rk = 1), runs AS (SELECT athlete_id, id FROM f WHERE lower(type) = 'run'),
latest AS (
    SELECT * FROM (
        SELECT athlete_id, CAST(regexp_extract(source_path, 'activity_details/(\d+)\.json$', 1) AS BIGINT) AS workout_id,
               TRY_CAST(fetched_at AS TIMESTAMPTZ) AS fetched, laps,
               row_number() OVER (PARTITION BY athlete_id, source_path ORDER BY TRY_CAST(fetched_at AS TIMESTAMPTZ) DESC) AS rk
        FROM feed_details) WHERE rk = 1
)
SELECT l.athlete_id, l.workout_id, l.fetched AS fetched_at,
       CAST(coalesce(len(list_filter(l.laps, lambda x: x IS NOT NULL)), 0) AS INTEGER) AS lap_count
FROM latest l SEMI JOIN runs r ON r.athlete_id = l.athlete_id AND r.id = l.workout_id
