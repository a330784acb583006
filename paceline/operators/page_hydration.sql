-- First page (90 rows) of each athlete's hydration entries, newest first.
WITH base AS (
SELECT athlete_id,
       CASE WHEN regexp_full_match(calendarDate, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(calendarDate AS DATE) END AS calendarDate,
       CASE WHEN regexp_full_match(timestampLocal, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?') THEN TRY_CAST(replace(timestampLocal, 'T', ' ') AS TIMESTAMP) END AS timestampLocal,
       CASE WHEN regexp_full_match(persistedTimestampGMT, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?') THEN TRY_CAST(replace(persistedTimestampGMT, 'T', ' ') AS TIMESTAMP) END AS persistedTimestampGMT,
       valueInML, estimatedSweatLossInML, activityId, capped, uuid.uuid AS uuid,
       regexp_extract(source_path, '([^/]*)$', 1) AS source_file, source_path, CASE WHEN len(regexp_extract_all(regexp_extract(regexp_extract(source_path, '([^/]*)$', 1), '^(.+?)(\.[^.]*)?$', 1), '(\d{4}-\d{2}-\d{2}|\d{8})', 1)) >= 2 THEN CAST(try_strptime(replace(regexp_extract_all(regexp_extract(regexp_extract(source_path, '([^/]*)$', 1), '^(.+?)(\.[^.]*)?$', 1), '(\d{4}-\d{2}-\d{2}|\d{8})', 1)[1], '-', ''), '%Y%m%d') AS DATE) END AS file_start_date, CASE WHEN len(regexp_extract_all(regexp_extract(regexp_extract(source_path, '([^/]*)$', 1), '^(.+?)(\.[^.]*)?$', 1), '(\d{4}-\d{2}-\d{2}|\d{8})', 1)) >= 2 THEN CAST(try_strptime(replace(regexp_extract_all(regexp_extract(regexp_extract(source_path, '([^/]*)$', 1), '^(.+?)(\.[^.]*)?$', 1), '(\d{4}-\d{2}-\d{2}|\d{8})', 1)[2], '-', ''), '%Y%m%d') AS DATE) END AS file_end_date
FROM hydration_export
), filtered AS (SELECT * FROM base ), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY "calendarDate" DESC NULLS LAST, "timestampLocal" DESC NULLS LAST, "persistedTimestampGMT" DESC NULLS LAST, "source_path" ASC NULLS LAST, "valueInML" ASC NULLS LAST, "estimatedSweatLossInML" ASC NULLS LAST, "activityId" ASC NULLS LAST, "capped" ASC NULLS LAST, "uuid" ASC NULLS LAST, "source_file" ASC NULLS LAST, "file_start_date" ASC NULLS LAST, "file_end_date" ASC NULLS LAST) AS rank,
           count(*) OVER (PARTITION BY athlete_id) AS total
    FROM filtered
)
SELECT athlete_id, CAST(rank AS INTEGER) AS rank, total, CAST(least(90, total) AS INTEGER) AS returned, "calendarDate", "timestampLocal", "persistedTimestampGMT", "valueInML", "estimatedSweatLossInML", "activityId", "capped", "uuid", "source_file", "source_path", "file_start_date", "file_end_date"
FROM ranked WHERE rank <= 90
