-- Stored activities from each athlete's earlier runs, plus new activities of its newest run past the overlap cutoff.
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
), incoming AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY athlete_id, a.id ORDER BY source_path, pos) AS rk
                   FROM valid WHERE run = last_run) WHERE rk = 1
), cutoffs AS (
    SELECT athlete_id, CAST(floor(epoch(max(TRY_CAST(replace(regexp_extract(a.start_date_local, '^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)', 1), 'T', ' ') AS TIMESTAMP)))) AS BIGINT) - 30 * 86400 AS cutoff
    FROM stored WHERE TRY_CAST(replace(regexp_extract(a.start_date_local, '^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)', 1), 'T', ' ') AS TIMESTAMP) IS NOT NULL GROUP BY athlete_id
)
SELECT athlete_id, a.id AS id, a.name AS name, a.start_date_local AS start_date_local, a.type AS type,
       a.distance AS distance, a.moving_time AS moving_time, a.elapsed_time AS elapsed_time,
       a.total_elevation_gain AS total_elevation_gain, a.end_latlng AS end_latlng, a.max_speed AS max_speed,
       a.average_speed AS average_speed,
       CASE WHEN a.has_heartrate THEN a.average_heartrate END AS average_heartrate,
       CASE WHEN a.has_heartrate THEN a.max_heartrate END AS max_heartrate,
       a.map.summary_polyline AS summary_polyline FROM stored
UNION ALL
SELECT i.athlete_id, i.a.id AS id, i.a.name AS name, i.a.start_date_local AS start_date_local, i.a.type AS type,
       i.a.distance AS distance, i.a.moving_time AS moving_time, i.a.elapsed_time AS elapsed_time,
       i.a.total_elevation_gain AS total_elevation_gain, i.a.end_latlng AS end_latlng, i.a.max_speed AS max_speed,
       i.a.average_speed AS average_speed,
       CASE WHEN i.a.has_heartrate THEN i.a.average_heartrate END AS average_heartrate,
       CASE WHEN i.a.has_heartrate THEN i.a.max_heartrate END AS max_heartrate,
       i.a.map.summary_polyline AS summary_polyline
FROM incoming i LEFT JOIN cutoffs c ON i.athlete_id = c.athlete_id
WHERE (c.cutoff IS NULL OR (CAST(floor(epoch(TRY_CAST(replace(regexp_extract(i.a.start_date_local, '^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)', 1), 'T', ' ') AS TIMESTAMP))) AS BIGINT) - CASE WHEN regexp_matches(i.a.start_date_local, '[+-]\d{2}:?\d{2}$') THEN (CASE WHEN regexp_extract(i.a.start_date_local, '([+-])(\d{2}):?(\d{2})$', 1) = '-' THEN -1 ELSE 1 END) * (CAST(regexp_extract(i.a.start_date_local, '([+-])(\d{2}):?(\d{2})$', 2) AS BIGINT) * 3600 + CAST(regexp_extract(i.a.start_date_local, '([+-])(\d{2}):?(\d{2})$', 3) AS BIGINT) * 60) ELSE 0 END) > c.cutoff)
  AND NOT EXISTS (SELECT 1 FROM stored s WHERE s.athlete_id = i.athlete_id AND s.a.id = i.a.id)
