-- Rows per written session partition: lower-case sport ('unknown' for NULL) and UTC start year.
SELECT coalesce(lower(sport), 'unknown') AS sport_part, CAST(year(timezone('UTC', start_time)) AS INTEGER) AS year, count(*) AS row_count
FROM (SELECT athlete_id,
       CASE WHEN regexp_extract(regexp_extract(regexp_extract(source_path, '([^/]*)$', 1), '^(.+?)(\.[^.]*)?$', 1), '_(\d+)$', 1) <> '' THEN regexp_extract(regexp_extract(regexp_extract(source_path, '([^/]*)$', 1), '^(.+?)(\.[^.]*)?$', 1), '_(\d+)$', 1) ELSE regexp_extract(regexp_extract(source_path, '([^/]*)$', 1), '^(.+?)(\.[^.]*)?$', 1) END AS activity_id,
       regexp_extract(source_path, '([^/]*)$', 1) AS source_file,
       file_id.type AS device_type, file_id.manufacturer AS device_manufacturer, file_id.garmin_product AS device_garmin_product,
       file_id.serial_number AS device_serial_number, file_id.time_created AS device_time_created, file_id.number AS device_number,
       list_filter(list_transform(sessions, lambda s: s."timestamp"), lambda x: x IS NOT NULL)[-1] AS "timestamp",
       list_filter(list_transform(sessions, lambda s: s."start_time"), lambda x: x IS NOT NULL)[-1] AS "start_time",
       list_filter(list_transform(sessions, lambda s: s."sport"), lambda x: x IS NOT NULL)[-1] AS "sport",
       list_filter(list_transform(sessions, lambda s: s."sub_sport"), lambda x: x IS NOT NULL)[-1] AS "sub_sport",
       list_filter(list_transform(sessions, lambda s: s."event"), lambda x: x IS NOT NULL)[-1] AS "event",
       list_filter(list_transform(sessions, lambda s: s."event_type"), lambda x: x IS NOT NULL)[-1] AS "event_type",
       list_filter(list_transform(sessions, lambda s: s."trigger"), lambda x: x IS NOT NULL)[-1] AS "trigger",
       list_filter(list_transform(sessions, lambda s: s."total_elapsed_time"), lambda x: x IS NOT NULL)[-1] AS "total_elapsed_time",
       list_filter(list_transform(sessions, lambda s: s."total_timer_time"), lambda x: x IS NOT NULL)[-1] AS "total_timer_time",
       list_filter(list_transform(sessions, lambda s: s."total_distance"), lambda x: x IS NOT NULL)[-1] AS "total_distance",
       list_filter(list_transform(sessions, lambda s: s."avg_speed"), lambda x: x IS NOT NULL)[-1] AS "avg_speed",
       list_filter(list_transform(sessions, lambda s: s."max_speed"), lambda x: x IS NOT NULL)[-1] AS "max_speed",
       CAST(list_filter(list_transform(sessions, lambda s: s."start_position_lat"), lambda x: x IS NOT NULL)[-1] AS DOUBLE) * (180.0 / 2147483648.0) AS "start_position_lat",
       CAST(list_filter(list_transform(sessions, lambda s: s."start_position_long"), lambda x: x IS NOT NULL)[-1] AS DOUBLE) * (180.0 / 2147483648.0) AS "start_position_long",
       list_filter(list_transform(sessions, lambda s: s."total_calories"), lambda x: x IS NOT NULL)[-1] AS "total_calories",
       list_filter(list_transform(sessions, lambda s: s."avg_heart_rate"), lambda x: x IS NOT NULL)[-1] AS "avg_heart_rate",
       list_filter(list_transform(sessions, lambda s: s."max_heart_rate"), lambda x: x IS NOT NULL)[-1] AS "max_heart_rate",
       list_filter(list_transform(sessions, lambda s: s."avg_cadence"), lambda x: x IS NOT NULL)[-1] AS "avg_cadence",
       list_filter(list_transform(sessions, lambda s: s."max_cadence"), lambda x: x IS NOT NULL)[-1] AS "max_cadence",
       list_filter(list_transform(sessions, lambda s: s."avg_running_cadence"), lambda x: x IS NOT NULL)[-1] AS "avg_running_cadence",
       list_filter(list_transform(sessions, lambda s: s."max_running_cadence"), lambda x: x IS NOT NULL)[-1] AS "max_running_cadence",
       list_filter(list_transform(sessions, lambda s: s."total_strides"), lambda x: x IS NOT NULL)[-1] AS "total_strides",
       list_filter(list_transform(sessions, lambda s: s."total_cycles"), lambda x: x IS NOT NULL)[-1] AS "total_cycles",
       list_filter(list_transform(sessions, lambda s: s."total_ascent"), lambda x: x IS NOT NULL)[-1] AS "total_ascent",
       list_filter(list_transform(sessions, lambda s: s."total_descent"), lambda x: x IS NOT NULL)[-1] AS "total_descent",
       list_filter(list_transform(sessions, lambda s: s."num_laps"), lambda x: x IS NOT NULL)[-1] AS "num_laps",
       list_filter(list_transform(sessions, lambda s: s."first_lap_index"), lambda x: x IS NOT NULL)[-1] AS "first_lap_index",
       list_filter(list_transform(sessions, lambda s: s."message_index"), lambda x: x IS NOT NULL)[-1] AS "message_index"
FROM fit_files
WHERE file_id.type = 'activity' AND size_bytes > 0 AND decode_error IS NULL) GROUP BY ALL
