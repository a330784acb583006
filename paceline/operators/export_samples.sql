-- Rows per written sample partition: UTC year and month of the sample time.
SELECT CAST(year(timezone('UTC', "timestamp")) AS INTEGER) AS year, CAST(month(timezone('UTC', "timestamp")) AS INTEGER) AS month,
       count(*) AS row_count
FROM (SELECT r.athlete_id,
       CASE WHEN regexp_extract(regexp_extract(regexp_extract(r.source_path, '([^/]*)$', 1), '^(.+?)(\.[^.]*)?$', 1), '_(\d+)$', 1) <> '' THEN regexp_extract(regexp_extract(regexp_extract(r.source_path, '([^/]*)$', 1), '^(.+?)(\.[^.]*)?$', 1), '_(\d+)$', 1) ELSE regexp_extract(regexp_extract(r.source_path, '([^/]*)$', 1), '^(.+?)(\.[^.]*)?$', 1) END AS activity_id,
       regexp_extract(r.source_path, '([^/]*)$', 1) AS source_file,
       r."timestamp", r.heart_rate, r.cadence, r.speed, r.distance, r.altitude, r.power, r.temperature,
       CAST(r.position_lat AS DOUBLE) * (180.0 / 2147483648.0) AS position_lat,
       CAST(r.position_long AS DOUBLE) * (180.0 / 2147483648.0) AS position_long
FROM fit_records r
SEMI JOIN fit_files f
  ON f.athlete_id = r.athlete_id AND f.source_path = r.source_path
 AND f.file_id.type = 'activity' AND f.size_bytes > 0 AND f.decode_error IS NULL) GROUP BY ALL
