-- Latest 365 daily resting heart rates above 0 per athlete, with a trailing 7-row mean (1 dp).
WITH rows AS (
    SELECT athlete_id,
           CASE WHEN regexp_full_match(calendarDate, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(calendarDate AS DATE) END AS d,
           restingHeartRate AS resting_hr, source_path
    FROM daily_summary_export
), kept AS (
    SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY d DESC, source_path DESC NULLS LAST, resting_hr DESC NULLS LAST) AS latest
    FROM rows WHERE d IS NOT NULL AND resting_hr > 0
)
SELECT athlete_id,
       CAST(row_number() OVER (PARTITION BY athlete_id ORDER BY latest DESC) AS INTEGER) AS seq,
       d AS date,
       resting_hr,
       round(avg(resting_hr) OVER (PARTITION BY athlete_id ORDER BY latest DESC ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) * 10) / 10 AS rolling_7d_avg
FROM kept
WHERE latest <= 365
