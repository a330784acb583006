-- Each athlete's latest stored wall-clock start and the next sync cutoff (that wall time as UTC minus 30 days).
WITH items AS (
    SELECT athlete_id, source_path, u.pos, u.a
    FROM feed_pages,
         LATERAL (SELECT unnest(raw_activities) AS a, unnest(range(1, len(raw_activities) + 1)) AS pos) AS u
), feed AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY athlete_id, a.id ORDER BY source_path, pos) AS rk
        FROM items WHERE a IS NOT NULL AND a.id IS NOT NULL) WHERE rk = 1
), walls AS (
    SELECT athlete_id,
           TRY_CAST(replace(regexp_extract(a.start_date_local, '^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)', 1), 'T', ' ') AS TIMESTAMP) AS wall
    FROM feed
)
SELECT athlete_id, max(wall) AS latest_start,
       CAST(epoch(max(wall)) AS BIGINT) - 30 * 86400 AS cutoff_epoch_s
FROM walls WHERE wall IS NOT NULL GROUP BY athlete_id
