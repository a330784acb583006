-- Each athlete's first 100 sleep rows by date, then sleep start (NULLs last), then path.
WITH s AS (SELECT athlete_id,
       CASE WHEN regexp_full_match(calendarDate, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(calendarDate AS DATE) END AS calendarDate,
       CASE WHEN regexp_full_match(sleepStartTimestampGMT, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?') THEN TRY_CAST(replace(sleepStartTimestampGMT, 'T', ' ') AS TIMESTAMP) END AS sleepStartTimestampGMT,
       CASE WHEN regexp_full_match(sleepEndTimestampGMT, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?') THEN TRY_CAST(replace(sleepEndTimestampGMT, 'T', ' ') AS TIMESTAMP) END AS sleepEndTimestampGMT,
       deepSleepSeconds, lightSleepSeconds, remSleepSeconds, awakeSleepSeconds, sleepWindowConfirmationType,
       sleepScores.overallScore AS sleepScores_overallScore, sleepScores.qualityScore AS sleepScores_qualityScore,
       sleepScores.remScore AS sleepScores_remScore, sleepScores.deepScore AS sleepScores_deepScore,
       CASE WHEN regexp_full_match(spo2SleepSummary.sleepMeasurementStartGMT, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?') THEN TRY_CAST(replace(spo2SleepSummary.sleepMeasurementStartGMT, 'T', ' ') AS TIMESTAMP) END AS spo2SleepSummary_sleepMeasurementStartGMT,
       CASE WHEN regexp_full_match(spo2SleepSummary.sleepMeasurementEndGMT, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?') THEN TRY_CAST(replace(spo2SleepSummary.sleepMeasurementEndGMT, 'T', ' ') AS TIMESTAMP) END AS spo2SleepSummary_sleepMeasurementEndGMT,
       spo2SleepSummary.averageSPO2 AS spo2SleepSummary_averageSPO2, spo2SleepSummary.lowestSPO2 AS spo2SleepSummary_lowestSPO2,
       retro,
       regexp_extract(source_path, '([^/]*)$', 1) AS source_file, source_path, CASE WHEN len(regexp_extract_all(regexp_extract(regexp_extract(source_path, '([^/]*)$', 1), '^(.+?)(\.[^.]*)?$', 1), '(\d{4}-\d{2}-\d{2}|\d{8})', 1)) >= 2 THEN CAST(try_strptime(replace(regexp_extract_all(regexp_extract(regexp_extract(source_path, '([^/]*)$', 1), '^(.+?)(\.[^.]*)?$', 1), '(\d{4}-\d{2}-\d{2}|\d{8})', 1)[1], '-', ''), '%Y%m%d') AS DATE) END AS file_start_date, CASE WHEN len(regexp_extract_all(regexp_extract(regexp_extract(source_path, '([^/]*)$', 1), '^(.+?)(\.[^.]*)?$', 1), '(\d{4}-\d{2}-\d{2}|\d{8})', 1)) >= 2 THEN CAST(try_strptime(replace(regexp_extract_all(regexp_extract(regexp_extract(source_path, '([^/]*)$', 1), '^(.+?)(\.[^.]*)?$', 1), '(\d{4}-\d{2}-\d{2}|\d{8})', 1)[2], '-', ''), '%Y%m%d') AS DATE) END AS file_end_date
FROM sleep_export), r AS (
    SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY "calendarDate" ASC NULLS LAST, "sleepStartTimestampGMT" ASC NULLS LAST,
                                 source_path ASC NULLS LAST, "athlete_id" ASC NULLS LAST, "calendarDate" ASC NULLS LAST, "sleepStartTimestampGMT" ASC NULLS LAST, "sleepEndTimestampGMT" ASC NULLS LAST, "deepSleepSeconds" ASC NULLS LAST, "lightSleepSeconds" ASC NULLS LAST, "remSleepSeconds" ASC NULLS LAST, "awakeSleepSeconds" ASC NULLS LAST, "sleepWindowConfirmationType" ASC NULLS LAST, "sleepScores_overallScore" ASC NULLS LAST, "sleepScores_qualityScore" ASC NULLS LAST, "sleepScores_remScore" ASC NULLS LAST, "sleepScores_deepScore" ASC NULLS LAST, "spo2SleepSummary_sleepMeasurementStartGMT" ASC NULLS LAST, "spo2SleepSummary_sleepMeasurementEndGMT" ASC NULLS LAST, "spo2SleepSummary_averageSPO2" ASC NULLS LAST, "spo2SleepSummary_lowestSPO2" ASC NULLS LAST, "retro" ASC NULLS LAST, "source_file" ASC NULLS LAST, "source_path" ASC NULLS LAST, "file_start_date" ASC NULLS LAST, "file_end_date" ASC NULLS LAST) AS seq
    FROM s
)
SELECT athlete_id, CAST(seq AS INTEGER) AS seq, "calendarDate", "sleepStartTimestampGMT", source_path, "deepSleepSeconds",
       "lightSleepSeconds", "remSleepSeconds"
FROM r WHERE seq <= 100
