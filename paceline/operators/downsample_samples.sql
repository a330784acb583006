-- Every k-th sample per activity (k = max(1, floor(n / 500))) with channel flags over the kept rows.
WITH s AS (SELECT r.athlete_id,
       CASE WHEN regexp_extract(regexp_extract(regexp_extract(r.source_path, '([^/]*)$', 1), '^(.+?)(\.[^.]*)?$', 1), '_(\d+)$', 1) <> '' THEN regexp_extract(regexp_extract(regexp_extract(r.source_path, '([^/]*)$', 1), '^(.+?)(\.[^.]*)?$', 1), '_(\d+)$', 1) ELSE regexp_extract(regexp_extract(r.source_path, '([^/]*)$', 1), '^(.+?)(\.[^.]*)?$', 1) END AS activity_id,
       regexp_extract(r.source_path, '([^/]*)$', 1) AS source_file,
       r."timestamp", r.heart_rate, r.cadence, r.speed, r.distance, r.altitude, r.power, r.temperature,
       CAST(r.position_lat AS DOUBLE) * (180.0 / 2147483648.0) AS position_lat,
       CAST(r.position_long AS DOUBLE) * (180.0 / 2147483648.0) AS position_long
FROM fit_records r
SEMI JOIN fit_files f
  ON f.athlete_id = r.athlete_id AND f.source_path = r.source_path
 AND f.file_id.type = 'activity' AND f.size_bytes > 0 AND f.decode_error IS NULL), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY athlete_id, activity_id ORDER BY "timestamp" ASC NULLS LAST, distance ASC NULLS LAST,
                                 speed ASC NULLS LAST, heart_rate ASC NULLS LAST, cadence ASC NULLS LAST, altitude ASC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY athlete_id, activity_id) AS n
    FROM s
), kept AS (SELECT * FROM numbered WHERE (rn - 1) % greatest(1, CAST(floor(n / 500) AS BIGINT)) = 0)
SELECT athlete_id, activity_id, rn, "timestamp", heart_rate, speed, cadence, altitude,
       bool_or(heart_rate IS NOT NULL) OVER w AS has_heart_rate, bool_or(speed IS NOT NULL) OVER w AS has_speed,
       bool_or(cadence IS NOT NULL) OVER w AS has_cadence, bool_or(altitude IS NOT NULL) OVER w AS has_altitude
FROM kept WINDOW w AS (PARTITION BY athlete_id, activity_id)
