-- Feed activities: first occurrence of each athlete's id by page path, then array position.
WITH items AS (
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
FROM ranked WHERE rk = 1
