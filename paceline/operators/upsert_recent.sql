-- Recent-mode sync of each athlete's newest run (now 2025-01-01T00:00:00Z, 30 days): recent incoming rows replace or add rows.
WITH items AS (
    SELECT athlete_id, source_path, regexp_extract(source_path, '(sync-[^/]+)', 1) AS run, u.pos, u.a
    FROM feed_pages,
         LATERAL (SELECT unnest(raw_activities) AS a, unnest(range(1, len(raw_activities) + 1)) AS pos) AS u
), runs AS (
    SELECT athlete_id, max(regexp_extract(source_path, '(sync-[^/]+)', 1)) AS last_run FROM feed_pages GROUP BY athlete_id
), valid AS (
    SELECT * FROM items JOIN runs USING (athlete_id) WHERE a IS NOT NULL AND a.id IS NOT NULL
), stored AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY athlete_id, a.id ORDER BY source_path, pos) AS rk
                   FROM valid WHERE run < last_run) WHERE rk = 1
), recent AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY athlete_id, a.id ORDER BY source_path, pos) AS rk
                   FROM valid WHERE run = last_run) WHERE rk = 1
      AND (CAST(floor(epoch(TRY_CAST(replace(regexp_extract(a.start_date_local, '^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)', 1), 'T', ' ') AS TIMESTAMP))) AS BIGINT) - CASE WHEN regexp_matches(a.start_date_local, '[+-]\d{2}:?\d{2}$') THEN (CASE WHEN regexp_extract(a.start_date_local, '([+-])(\d{2}):?(\d{2})$', 1) = '-' THEN -1 ELSE 1 END) * (CAST(regexp_extract(a.start_date_local, '([+-])(\d{2}):?(\d{2})$', 2) AS BIGINT) * 3600 + CAST(regexp_extract(a.start_date_local, '([+-])(\d{2}):?(\d{2})$', 3) AS BIGINT) * 60) ELSE 0 END) > 1735689600 - 30 * 86400
)
SELECT athlete_id, a.id AS id, a.name AS name, a.start_date_local AS start_date_local, a.type AS type,
       a.distance AS distance, a.moving_time AS moving_time, a.elapsed_time AS elapsed_time,
       a.total_elevation_gain AS total_elevation_gain, a.end_latlng AS end_latlng, a.max_speed AS max_speed,
       a.average_speed AS average_speed,
       CASE WHEN a.has_heartrate THEN a.average_heartrate END AS average_heartrate,
       CASE WHEN a.has_heartrate THEN a.max_heartrate END AS max_heartrate,
       a.map.summary_polyline AS summary_polyline FROM recent
UNION ALL
SELECT s.athlete_id, s.a.id AS id, s.a.name AS name, s.a.start_date_local AS start_date_local, s.a.type AS type,
       s.a.distance AS distance, s.a.moving_time AS moving_time, s.a.elapsed_time AS elapsed_time,
       s.a.total_elevation_gain AS total_elevation_gain, s.a.end_latlng AS end_latlng, s.a.max_speed AS max_speed,
       s.a.average_speed AS average_speed,
       CASE WHEN s.a.has_heartrate THEN s.a.average_heartrate END AS average_heartrate,
       CASE WHEN s.a.has_heartrate THEN s.a.max_heartrate END AS max_heartrate,
       s.a.map.summary_polyline AS summary_polyline
FROM stored s WHERE NOT EXISTS (SELECT 1 FROM recent r WHERE r.athlete_id = s.athlete_id AND r.a.id = s.a.id)
