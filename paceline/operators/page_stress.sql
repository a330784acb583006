-- First page (90 rows) of each athlete's daily stress rows, newest first.
WITH base AS (
WITH exploded AS (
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
WHERE agg IS NOT NULL AND agg.type IS NOT NULL AND agg.type <> ''
), filtered AS (SELECT * FROM base ), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY "calendar_date" DESC NULLS LAST, "stress_type" ASC NULLS LAST, "average_stress_level" ASC NULLS LAST, "average_stress_level_intensity" ASC NULLS LAST, "max_stress_level" ASC NULLS LAST, "stress_intensity_count" ASC NULLS LAST, "stress_duration" ASC NULLS LAST, "rest_duration" ASC NULLS LAST, "low_duration" ASC NULLS LAST, "medium_duration" ASC NULLS LAST, "high_duration" ASC NULLS LAST, "activity_duration" ASC NULLS LAST, "total_duration" ASC NULLS LAST, "total_stress_count" ASC NULLS LAST, "total_stress_intensity" ASC NULLS LAST, "stress_off_wrist_count" ASC NULLS LAST, "stress_too_active_count" ASC NULLS LAST, "uncategorized_duration" ASC NULLS LAST) AS rank,
           count(*) OVER (PARTITION BY athlete_id) AS total
    FROM filtered
)
SELECT athlete_id, CAST(rank AS INTEGER) AS rank, total, CAST(least(90, total) AS INTEGER) AS returned, "calendar_date", "stress_type", "average_stress_level", "average_stress_level_intensity", "max_stress_level", "stress_intensity_count", "stress_duration", "rest_duration", "low_duration", "medium_duration", "high_duration", "activity_duration", "total_duration", "total_stress_count", "total_stress_intensity", "stress_off_wrist_count", "stress_too_active_count", "uncategorized_duration"
FROM ranked WHERE rank <= 90
