-- Device sessions per athlete and lower-cased sport, ranked by count then sport.
WITH files AS (
    SELECT athlete_id,
           list_filter(list_transform(sessions, lambda s: s.sport), lambda x: x IS NOT NULL) AS sports,
           list_filter(list_transform(sessions, lambda s: s.total_distance), lambda x: x IS NOT NULL) AS dists,
           list_filter(list_transform(sessions, lambda s: s.avg_heart_rate), lambda x: x IS NOT NULL) AS hrs,
           list_filter(list_transform(sessions, lambda s: s.total_calories), lambda x: x IS NOT NULL) AS cals,
           list_filter(list_transform(sessions, lambda s: s.total_elapsed_time), lambda x: x IS NOT NULL) AS els
    FROM fit_files
    WHERE file_id.type = 'activity' AND size_bytes > 0 AND decode_error IS NULL
), s AS (
    SELECT athlete_id,
           lower(sports[-1]) AS sport,
           CAST(dists[-1] AS DECIMAL(38, 9)) AS dist,
           hrs[-1] AS hr, cals[-1] AS cal,
           CAST(els[-1] AS DECIMAL(38, 9)) AS el
    FROM files
), g AS (
    SELECT athlete_id, sport, count(*) AS total_activities,
           CAST(sum(dist) AS DOUBLE) AS d_sum, count(dist) AS d_n, avg(hr) AS hr_avg, sum(cal) AS cal_sum,
           CAST(sum(el) AS DOUBLE) AS e_sum, count(el) AS e_n
    FROM s WHERE sport IS NOT NULL GROUP BY ALL
)
SELECT athlete_id, sport,
       CAST(row_number() OVER (PARTITION BY athlete_id ORDER BY total_activities DESC, sport) AS INTEGER) AS rank,
       total_activities,
       round(d_sum / 1000.0 * 10) / 10 AS total_distance_km,
       round(d_sum / d_n / 1000.0 * 100) / 100 AS avg_distance_km,
       round(hr_avg) AS avg_heart_rate,
       round(CAST(cal_sum AS DOUBLE)) AS total_calories,
       round(e_sum / e_n / 60.0 * 10) / 10 AS avg_duration_min
FROM g
