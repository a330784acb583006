-- Latest 365 daily step rows per athlete, then a trailing mean over the current and 6 earlier rows (0 dp).
WITH rows AS (
    SELECT athlete_id,
           CASE WHEN regexp_full_match(calendarDate, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(calendarDate AS DATE) END AS d,
           totalSteps AS steps, source_path
    FROM daily_summary_export
), kept AS (
    SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY d DESC, source_path DESC NULLS LAST, steps DESC NULLS LAST) AS latest
    FROM rows WHERE d IS NOT NULL AND steps IS NOT NULL
)
SELECT athlete_id,
       CAST(row_number() OVER (PARTITION BY athlete_id ORDER BY latest DESC) AS INTEGER) AS seq,
       d AS date,
       steps,
       round(avg(steps) OVER (PARTITION BY athlete_id ORDER BY latest DESC ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)) AS rolling_7d_avg
FROM kept
WHERE latest <= 365
