-- Feed activities per athlete and local calendar month; rank 1 is the newest month.
WITH items AS (
    SELECT athlete_id, source_path, u.pos, u.a
    FROM feed_pages,
         LATERAL (SELECT unnest(raw_activities) AS a, unnest(range(1, len(raw_activities) + 1)) AS pos) AS u
), feed AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY athlete_id, a.id ORDER BY source_path, pos) AS rk
        FROM items WHERE a IS NOT NULL AND a.id IS NOT NULL) WHERE rk = 1
), local AS (
    SELECT athlete_id, a.distance AS distance, a.moving_time AS moving_time,
           TRY_CAST(replace(regexp_extract(a.start_date_local, '^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)', 1), 'T', ' ') AS TIMESTAMP) AS t
    FROM feed
), monthly AS (
    SELECT athlete_id, CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month, count(*) AS activity_count,
           CAST(sum(CAST(distance AS DECIMAL(38, 9))) AS DOUBLE) AS dist, CAST(sum(moving_time) AS BIGINT) AS total_moving_time_s
    FROM local WHERE t IS NOT NULL GROUP BY ALL
)
SELECT athlete_id, year, month,
       CAST(row_number() OVER (PARTITION BY athlete_id ORDER BY year DESC, month DESC) AS INTEGER) AS rank,
       activity_count,
       round(dist / 1609.344 * 10) / 10 AS total_distance_mi,
       total_moving_time_s
FROM monthly
