-- Typed daily summaries with file lineage, without the nested stress list.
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
