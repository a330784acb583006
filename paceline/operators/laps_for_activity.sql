-- Laps of feed activities whose id ends in '1', in lap order.
WITH laps AS (WITH latest AS (
    SELECT athlete_id, source_path, laps,
           CAST(regexp_extract(source_path, 'activity_details/(\d+)\.json$', 1) AS BIGINT) AS workout_id,
           row_number() OVER (PARTITION BY athlete_id, source_path ORDER BY TRY_CAST(fetched_at AS TIMESTAMPTZ) DESC) AS rk
    FROM feed_details
), laps AS (
    SELECT athlete_id, workout_id, unnest(laps) AS l FROM latest WHERE rk = 1
)
SELECT athlete_id, workout_id, l.id AS lap_id, CAST(l.lap_index AS INTEGER) AS lap_index, CAST(l.split AS INTEGER) AS split,
       l.distance AS distance, l.moving_time AS moving_time, l.average_speed AS average_speed, l.max_speed AS max_speed,
       l.average_heartrate AS average_heartrate, l.max_heartrate AS max_heartrate, l.average_cadence AS average_cadence
FROM laps WHERE l IS NOT NULL)
SELECT athlete_id, workout_id,
       CAST(row_number() OVER (PARTITION BY workout_id ORDER BY lap_index ASC NULLS LAST, lap_id ASC NULLS LAST, athlete_id ASC NULLS LAST,
            split ASC NULLS LAST, distance ASC NULLS LAST, moving_time ASC NULLS LAST, average_speed ASC NULLS LAST, max_speed ASC NULLS LAST,
            average_heartrate ASC NULLS LAST, max_heartrate ASC NULLS LAST, average_cadence ASC NULLS LAST) AS INTEGER) AS seq,
       lap_id, lap_index, split, distance, moving_time, average_speed, max_speed, average_heartrate, max_heartrate, average_cadence
FROM laps WHERE CAST(workout_id AS VARCHAR) LIKE '%1'
