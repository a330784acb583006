-- Stored runs whose laps have not been fetched yet, newest first.
WITH items AS (
    SELECT athlete_id, source_path, regexp_extract(source_path, '(sync-[^/]+)', 1) AS run, u.pos, u.a
    FROM feed_pages,
         LATERAL (SELECT unnest(raw_activities) AS a, unnest(range(1, len(raw_activities) + 1)) AS pos) AS u
), feed AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY athlete_id, a.id ORDER BY source_path, pos) AS rk
                   FROM items WHERE a IS NOT NULL AND a.id IS NOT NULL) WHERE rk = 1
), processed AS (
    SELECT DISTINCT athlete_id, CAST(regexp_extract(source_path, 'activity_details/(\d+)\.json$', 1) AS BIGINT) AS id
    FROM feed_details WHERE regexp_matches(source_path, 'activity_details/\d+\.json$')
), runs AS (
    SELECT f.athlete_id, f.a.id AS id, f.a.start_date_local AS start_date_local
    FROM feed f WHERE lower(f.a.type) = 'run'
      AND NOT EXISTS (SELECT 1 FROM processed p WHERE p.athlete_id = f.athlete_id AND p.id = f.a.id)
)
SELECT athlete_id, id, start_date_local,
       CAST(row_number() OVER (PARTITION BY athlete_id ORDER BY TRY_CAST(replace(regexp_extract(start_date_local, '^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)', 1), 'T', ' ') AS TIMESTAMP) DESC NULLS LAST, id DESC) AS INTEGER) AS rank
FROM runs
