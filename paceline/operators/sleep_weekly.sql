-- Weekly sleep per athlete: mean stage hours (2 dp), mean score (1 dp), nights; latest 52 weeks.
WITH nights AS (
    SELECT athlete_id,
           CASE WHEN regexp_full_match(calendarDate, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(calendarDate AS DATE) END AS d,
           CASE WHEN deepSleepSeconds IS NOT NULL AND lightSleepSeconds IS NOT NULL AND remSleepSeconds IS NOT NULL
                THEN deepSleepSeconds + lightSleepSeconds + remSleepSeconds END AS stage_seconds,
           sleepScores.overallScore AS score
    FROM sleep_export
), weekly AS (
    SELECT athlete_id,
           CAST(date_trunc('week', d) AS DATE) AS week_start,
           round(avg(stage_seconds) / 3600.0 * 100) / 100 AS avg_sleep_hours,
           round(avg(score) * 10) / 10 AS avg_sleep_score,
           count(*) AS nights
    FROM nights
    WHERE d IS NOT NULL
    GROUP BY ALL
)
SELECT athlete_id, week_start, avg_sleep_hours, avg_sleep_score, nights
FROM (SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY week_start DESC) AS rk FROM weekly)
WHERE rk <= 52
