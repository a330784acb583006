-- Rows of feed activities and laps per athlete and year; a lap has the year of its activity.
WITH activities AS (
    SELECT DISTINCT ON (athlete_id, a.id) athlete_id, a.id AS id,
           year(TRY_CAST(regexp_extract(a.start_date_local, '^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2})?)?') AS TIMESTAMP)) AS year
    FROM (SELECT athlete_id, source_path, unnest(raw_activities) AS a, unnest(range(1, len(raw_activities) + 1)) AS pos FROM feed_pages)
    WHERE a.id IS NOT NULL
    ORDER BY athlete_id, a.id, source_path, pos
), landings AS (
    SELECT DISTINCT ON (athlete_id, source_path) athlete_id, laps,
           CAST(regexp_extract(source_path, 'activity_details/(\d+)\.json$', 1) AS BIGINT) AS id
    FROM feed_details
    ORDER BY athlete_id, source_path, TRY_CAST(fetched_at AS TIMESTAMPTZ) DESC
), laps AS (
    SELECT athlete_id, id, unnest(laps) AS lap FROM landings
)
SELECT 'strava_activities' AS table_name, athlete_id, CAST(year AS INTEGER) AS year, count(*) AS row_count
FROM activities GROUP BY ALL
UNION ALL
SELECT 'strava_laps', l.athlete_id, CAST(a.year AS INTEGER), count(*)
FROM laps l LEFT JOIN activities a ON a.athlete_id = l.athlete_id AND a.id = l.id
WHERE l.lap IS NOT NULL GROUP BY ALL
