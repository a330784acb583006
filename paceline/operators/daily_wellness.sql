-- One row per athlete and date: sleep hours, steps, resting rate, TOTAL stress and water, repeated rows counted once per source.
WITH sleep AS (SELECT DISTINCT * EXCLUDE (source_file, source_path, file_start_date, file_end_date) FROM (SELECT athlete_id,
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
FROM sleep_export)),
daily AS (SELECT DISTINCT * EXCLUDE (source_file, source_path, file_start_date, file_end_date) FROM (SELECT athlete_id,
       CASE WHEN regexp_full_match(calendarDate, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(calendarDate AS DATE) END AS calendarDate,
       CASE WHEN regexp_full_match(wellnessStartTimeGmt, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?') THEN TRY_CAST(replace(wellnessStartTimeGmt, 'T', ' ') AS TIMESTAMP) END AS wellnessStartTimeGmt,
       CASE WHEN regexp_full_match(wellnessEndTimeGmt, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?') THEN TRY_CAST(replace(wellnessEndTimeGmt, 'T', ' ') AS TIMESTAMP) END AS wellnessEndTimeGmt,
       CASE WHEN regexp_full_match(wellnessStartTimeLocal, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?') THEN TRY_CAST(replace(wellnessStartTimeLocal, 'T', ' ') AS TIMESTAMP) END AS wellnessStartTimeLocal,
       CASE WHEN regexp_full_match(wellnessEndTimeLocal, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?') THEN TRY_CAST(replace(wellnessEndTimeLocal, 'T', ' ') AS TIMESTAMP) END AS wellnessEndTimeLocal,
       totalSteps, dailyStepGoal, totalDistanceMeters, restingHeartRate, minHeartRate, maxHeartRate,
       totalKilocalories, includesWellnessData,
       regexp_extract(source_path, '([^/]*)$', 1) AS source_file, source_path, CASE WHEN len(regexp_extract_all(regexp_extract(regexp_extract(source_path, '([^/]*)$', 1), '^(.+?)(\.[^.]*)?$', 1), '(\d{4}-\d{2}-\d{2}|\d{8})', 1)) >= 2 THEN CAST(try_strptime(replace(regexp_extract_all(regexp_extract(regexp_extract(source_path, '([^/]*)$', 1), '^(.+?)(\.[^.]*)?$', 1), '(\d{4}-\d{2}-\d{2}|\d{8})', 1)[1], '-', ''), '%Y%m%d') AS DATE) END AS file_start_date, CASE WHEN len(regexp_extract_all(regexp_extract(regexp_extract(source_path, '([^/]*)$', 1), '^(.+?)(\.[^.]*)?$', 1), '(\d{4}-\d{2}-\d{2}|\d{8})', 1)) >= 2 THEN CAST(try_strptime(replace(regexp_extract_all(regexp_extract(regexp_extract(source_path, '([^/]*)$', 1), '^(.+?)(\.[^.]*)?$', 1), '(\d{4}-\d{2}-\d{2}|\d{8})', 1)[2], '-', ''), '%Y%m%d') AS DATE) END AS file_end_date
FROM daily_summary_export)),
water AS (SELECT DISTINCT * EXCLUDE (source_file, source_path, file_start_date, file_end_date) FROM (SELECT athlete_id,
       CASE WHEN regexp_full_match(calendarDate, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(calendarDate AS DATE) END AS calendarDate,
       CASE WHEN regexp_full_match(timestampLocal, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?') THEN TRY_CAST(replace(timestampLocal, 'T', ' ') AS TIMESTAMP) END AS timestampLocal,
       CASE WHEN regexp_full_match(persistedTimestampGMT, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?') THEN TRY_CAST(replace(persistedTimestampGMT, 'T', ' ') AS TIMESTAMP) END AS persistedTimestampGMT,
       valueInML, estimatedSweatLossInML, activityId, capped, uuid.uuid AS uuid,
       regexp_extract(source_path, '([^/]*)$', 1) AS source_file, source_path, CASE WHEN len(regexp_extract_all(regexp_extract(regexp_extract(source_path, '([^/]*)$', 1), '^(.+?)(\.[^.]*)?$', 1), '(\d{4}-\d{2}-\d{2}|\d{8})', 1)) >= 2 THEN CAST(try_strptime(replace(regexp_extract_all(regexp_extract(regexp_extract(source_path, '([^/]*)$', 1), '^(.+?)(\.[^.]*)?$', 1), '(\d{4}-\d{2}-\d{2}|\d{8})', 1)[1], '-', ''), '%Y%m%d') AS DATE) END AS file_start_date, CASE WHEN len(regexp_extract_all(regexp_extract(regexp_extract(source_path, '([^/]*)$', 1), '^(.+?)(\.[^.]*)?$', 1), '(\d{4}-\d{2}-\d{2}|\d{8})', 1)) >= 2 THEN CAST(try_strptime(replace(regexp_extract_all(regexp_extract(regexp_extract(source_path, '([^/]*)$', 1), '^(.+?)(\.[^.]*)?$', 1), '(\d{4}-\d{2}-\d{2}|\d{8})', 1)[2], '-', ''), '%Y%m%d') AS DATE) END AS file_end_date
FROM hydration_export)),
stress AS (SELECT DISTINCT * FROM (WITH exploded AS (
    SELECT athlete_id, CASE WHEN regexp_full_match(calendarDate, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(calendarDate AS DATE) END AS calendar_date, unnest(allDayStress.aggregatorList) AS agg
    FROM daily_summary_export
)
SELECT athlete_id, calendar_date, agg.type AS stress_type,
       agg.averageStressLevel AS average_stress_level,
       agg.averageStressLevelIntensity AS average_stress_level_intensity,
       agg.maxStressLevel AS max_stress_level,
       agg.stressIntensityCount AS stress_intensity_count,
       agg.stressDuration AS stress_duration,
       agg.restDuration AS rest_duration,
       agg.lowDuration AS low_duration,
       agg.mediumDuration AS medium_duration,
       agg.highDuration AS high_duration,
       agg.activityDuration AS activity_duration,
       agg.totalDuration AS total_duration,
       agg.totalStressCount AS total_stress_count,
       agg.totalStressIntensity AS total_stress_intensity,
       agg.stressOffWristCount AS stress_off_wrist_count,
       agg.stressTooActiveCount AS stress_too_active_count,
       agg.uncategorizedDuration AS uncategorized_duration
FROM exploded
WHERE agg IS NOT NULL AND agg.type IS NOT NULL AND agg.type <> '')),
parts AS (
    SELECT athlete_id, calendarDate AS date,
           avg(CASE WHEN deepSleepSeconds IS NOT NULL AND lightSleepSeconds IS NOT NULL AND remSleepSeconds IS NOT NULL
                    THEN deepSleepSeconds + lightSleepSeconds + remSleepSeconds END) / 3600.0 AS sleep_hours,
           CAST(NULL AS BIGINT) AS total_steps, CAST(NULL AS BIGINT) AS resting_hr, CAST(NULL AS DOUBLE) AS total_stress_avg,
           CAST(NULL AS DOUBLE) AS water_ml
    FROM sleep WHERE calendarDate IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT athlete_id, calendarDate, NULL, max(totalSteps), max(restingHeartRate), NULL, NULL
    FROM daily WHERE calendarDate IS NOT NULL GROUP BY athlete_id, calendarDate
    UNION ALL
    SELECT athlete_id, calendar_date, NULL, NULL, NULL, avg(average_stress_level), NULL
    FROM stress WHERE calendar_date IS NOT NULL AND stress_type = 'TOTAL' GROUP BY athlete_id, calendar_date
    UNION ALL
    SELECT athlete_id, calendarDate, NULL, NULL, NULL, NULL, sum(valueInML)
    FROM water WHERE calendarDate IS NOT NULL GROUP BY athlete_id, calendarDate
)
SELECT athlete_id, date, max(sleep_hours) AS sleep_hours, max(total_steps) AS total_steps, max(resting_hr) AS resting_hr,
       max(total_stress_avg) AS total_stress_avg, max(water_ml) AS water_ml
FROM parts GROUP BY athlete_id, date
