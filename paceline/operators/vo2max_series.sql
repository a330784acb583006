-- VO2 max trend split into one date-ordered series per athlete and sport as written.
WITH trend AS (WITH r AS (
    SELECT athlete_id,
           CASE WHEN regexp_full_match(calendarDate, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(calendarDate AS DATE) END AS d,
           CASE WHEN regexp_full_match(timestampGmt, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?')
                THEN TRY_CAST(replace(timestampGmt, 'T', ' ') AS TIMESTAMP) END AS ts,
           source_path, sport, vo2MaxValue
    FROM vo2max_export
    WHERE vo2MaxValue IS NOT NULL
)
SELECT athlete_id,
       CAST(row_number() OVER (PARTITION BY athlete_id ORDER BY d ASC NULLS LAST, ts ASC NULLS LAST, source_path ASC NULLS LAST,
                                                            sport ASC NULLS LAST, vo2MaxValue ASC NULLS LAST) AS INTEGER) AS seq,
       d AS date,
       sport,
       round(vo2MaxValue * 10) / 10 AS vo2_max
FROM r)
SELECT athlete_id, sport, list(struct_pack(date := date, vo2_max := vo2_max) ORDER BY seq) AS points
FROM trend GROUP BY athlete_id, sport
