-- One typed row per day and all-day stress aggregator with a non-empty type.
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
