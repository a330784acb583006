-- First page (90 rows) of each athlete's daily summaries, newest first.
WITH base AS (
SELECT athlete_id,
       CASE WHEN regexp_full_match(calendarDate, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(calendarDate AS DATE) END AS calendarDate,
       CASE WHEN regexp_full_match(wellnessStartTimeGmt, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?') THEN TRY_CAST(replace(wellnessStartTimeGmt, 'T', ' ') AS TIMESTAMP) END AS wellnessStartTimeGmt,
       CASE WHEN regexp_full_match(wellnessEndTimeGmt, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?') THEN TRY_CAST(replace(wellnessEndTimeGmt, 'T', ' ') AS TIMESTAMP) END AS wellnessEndTimeGmt,
       CASE WHEN regexp_full_match(wellnessStartTimeLocal, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?') THEN TRY_CAST(replace(wellnessStartTimeLocal, 'T', ' ') AS TIMESTAMP) END AS wellnessStartTimeLocal,
       CASE WHEN regexp_full_match(wellnessEndTimeLocal, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?') THEN TRY_CAST(replace(wellnessEndTimeLocal, 'T', ' ') AS TIMESTAMP) END AS wellnessEndTimeLocal,
       totalSteps, dailyStepGoal, totalDistanceMeters, restingHeartRate, minHeartRate, maxHeartRate,
       totalKilocalories, includesWellnessData,
       regexp_extract(source_path, '([^/]*)$', 1) AS source_file, source_path, CASE WHEN len(regexp_extract_all(regexp_extract(regexp_extract(source_path, '([^/]*)$', 1), '^(.+?)(\.[^.]*)?$', 1), '(\d{4}-\d{2}-\d{2}|\d{8})', 1)) >= 2 THEN CAST(try_strptime(replace(regexp_extract_all(regexp_extract(regexp_extract(source_path, '([^/]*)$', 1), '^(.+?)(\.[^.]*)?$', 1), '(\d{4}-\d{2}-\d{2}|\d{8})', 1)[1], '-', ''), '%Y%m%d') AS DATE) END AS file_start_date, CASE WHEN len(regexp_extract_all(regexp_extract(regexp_extract(source_path, '([^/]*)$', 1), '^(.+?)(\.[^.]*)?$', 1), '(\d{4}-\d{2}-\d{2}|\d{8})', 1)) >= 2 THEN CAST(try_strptime(replace(regexp_extract_all(regexp_extract(regexp_extract(source_path, '([^/]*)$', 1), '^(.+?)(\.[^.]*)?$', 1), '(\d{4}-\d{2}-\d{2}|\d{8})', 1)[2], '-', ''), '%Y%m%d') AS DATE) END AS file_end_date
FROM daily_summary_export
), filtered AS (SELECT * FROM base ), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY "calendarDate" DESC NULLS LAST, "wellnessStartTimeGmt" DESC NULLS LAST, "source_path" ASC NULLS LAST, "wellnessEndTimeGmt" ASC NULLS LAST, "wellnessStartTimeLocal" ASC NULLS LAST, "wellnessEndTimeLocal" ASC NULLS LAST, "totalSteps" ASC NULLS LAST, "dailyStepGoal" ASC NULLS LAST, "totalDistanceMeters" ASC NULLS LAST, "restingHeartRate" ASC NULLS LAST, "minHeartRate" ASC NULLS LAST, "maxHeartRate" ASC NULLS LAST, "totalKilocalories" ASC NULLS LAST, "includesWellnessData" ASC NULLS LAST, "source_file" ASC NULLS LAST, "file_start_date" ASC NULLS LAST, "file_end_date" ASC NULLS LAST) AS rank,
           count(*) OVER (PARTITION BY athlete_id) AS total
    FROM filtered
)
SELECT athlete_id, CAST(rank AS INTEGER) AS rank, total, CAST(least(90, total) AS INTEGER) AS returned, "calendarDate", "wellnessStartTimeGmt", "wellnessEndTimeGmt", "wellnessStartTimeLocal", "wellnessEndTimeLocal", "totalSteps", "dailyStepGoal", "totalDistanceMeters", "restingHeartRate", "minHeartRate", "maxHeartRate", "totalKilocalories", "includesWellnessData", "source_file", "source_path", "file_start_date", "file_end_date"
FROM ranked WHERE rank <= 90
