-- Normalisation issues of every valid plan, numbered in the order met: weeks, then workouts in input order, then the ending.
WITH req AS (WITH r AS (
    SELECT request_id, athlete_id, coalesce(race_type, '') AS race_type, race_type AS raw_type,
           CASE WHEN regexp_full_match(race_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(race_date AS DATE) END AS race_date, CAST(timezone('UTC', submitted_at) AS DATE) AS today,
           coalesce(event_name_or_distance, '') AS event_name_or_distance, event_name_or_distance AS raw_event,
           list_filter(list_transform(coalesce(preferred_days, []), lambda x: lower(regexp_replace(regexp_replace(x, '^[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ''), '[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', ''))), lambda x, i: list_position(list_transform(coalesce(preferred_days, []), lambda x: lower(regexp_replace(regexp_replace(x, '^[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ''), '[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', ''))), x) = i) AS preferred_days, list_filter(list_transform(coalesce(blocked_days, []), lambda x: lower(regexp_replace(regexp_replace(x, '^[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ''), '[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', ''))), lambda x, i: list_position(list_transform(coalesce(blocked_days, []), lambda x: lower(regexp_replace(regexp_replace(x, '^[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ''), '[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', ''))), x) = i) AS blocked_days,
           list_filter(list_transform(coalesce(triathlon_disciplines, []), lambda x: lower(regexp_replace(regexp_replace(x, '^[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ''), '[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', ''))), lambda x, i: list_position(list_transform(coalesce(triathlon_disciplines, []), lambda x: lower(regexp_replace(regexp_replace(x, '^[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ''), '[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', ''))), x) = i) AS triathlon_disciplines,
           coalesce(include_strength, false) AS include_strength, coalesce(include_mobility, false) AS include_mobility
    FROM plan_requests
), v AS (
    SELECT *, list_filter([
        CASE WHEN raw_type IS NULL OR raw_type NOT IN ('running', 'triathlon') THEN 'race_type' END,
        CASE WHEN race_date IS NULL OR race_date < today THEN 'race_date' END,
        CASE WHEN raw_event IS NULL OR raw_event = '' THEN 'event' END,
        CASE WHEN len(list_filter(preferred_days, lambda x: x IS NULL OR NOT list_contains(['monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday', 'sunday'], x))) > 0 THEN 'preferred_days' END,
        CASE WHEN len(list_filter(blocked_days, lambda x: x IS NULL OR NOT list_contains(['monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday', 'sunday'], x))) > 0 THEN 'blocked_days' END,
        CASE WHEN len(list_filter(triathlon_disciplines, lambda x: x IS NULL OR NOT list_contains(['swim', 'bike', 'run'], x))) > 0 THEN 'triathlon_disciplines' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM r
)
SELECT request_id, athlete_id, len(reasons) = 0 AS valid, reasons, race_type, race_date, event_name_or_distance,
       preferred_days, blocked_days, triathlon_disciplines, include_strength, include_mobility
FROM v),
texts AS (
    SELECT response_id, request_id,
           coalesce(array_to_string(flatten(list_transform(
               list_filter(coalesce(output, []), lambda o: o.type = 'message'),
               lambda o: list_transform(
                   list_filter(coalesce(o.content, []), lambda c: c.type = 'output_text' AND c.text IS NOT NULL AND c.text <> ''),
                   lambda c: c.text))), ''), '') AS text
    FROM plan_responses
), ok AS (
    SELECT t.response_id, t.text, r.race_date, r.race_type, r.event_name_or_distance, r.blocked_days
    FROM texts t JOIN req r ON r.request_id = t.request_id AND r.valid
    WHERE t.text <> '' AND coalesce(json_valid(t.text), false)
), docs AS (
    SELECT * FROM ok WHERE json_type(CASE WHEN json_valid(text) THEN text ELSE '{}' END) = 'OBJECT'
), weeks AS (
    SELECT response_id, race_date, race_type, event_name_or_distance, blocked_days, unnest(wl) AS week_json, generate_subscripts(wl, 1) AS week_pos
    FROM (SELECT *, CAST(json_extract(text, '$.weeks[*]') AS JSON[]) AS wl FROM docs
          WHERE json_type(text, '$.weeks') = 'ARRAY')
), workouts AS (
    SELECT response_id, race_date, race_type, event_name_or_distance, blocked_days, week_pos,
           unnest(ol) AS w, generate_subscripts(ol, 1) AS workout_pos
    FROM (SELECT *, CAST(json_extract(week_json, '$.workouts[*]') AS JSON[]) AS ol FROM weeks
          WHERE json_type(week_json) = 'OBJECT' AND json_type(week_json, '$.workouts') = 'ARRAY')
), typed AS (
    SELECT response_id, race_date, race_type, event_name_or_distance, blocked_days, CAST(week_pos AS INTEGER) AS week_pos,
           CAST(workout_pos AS INTEGER) AS workout_pos,
           CASE WHEN regexp_full_match(json_extract_string(w, '$.workout_date'), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(json_extract_string(w, '$.workout_date') AS DATE) END AS workout_date,
           json_extract_string(w, '$.discipline') AS discipline, json_extract_string(w, '$.title') AS title,
           json_extract_string(w, '$.description') AS description,
           TRY_CAST(json_extract(w, '$.duration_minutes') AS BIGINT) AS duration_minutes,
           TRY_CAST(json_extract(w, '$.distance_miles') AS DOUBLE) AS distance_miles,
           json_extract_string(w, '$.intensity') AS intensity,
           TRY_CAST(json_extract(w, '$.is_rest_day') AS BOOLEAN) AS is_rest_day,
           TRY_CAST(json_extract(w, '$.is_cross_training') AS BOOLEAN) AS is_cross_training,
           json_extract_string(w, '$.mobility_notes') AS mobility_notes,
           json_extract_string(w, '$.strength_notes') AS strength_notes,
           json_extract_string(w, '$.injury_notes') AS injury_notes
    FROM workouts), judged AS (
    SELECT *, CASE WHEN workout_date IS NULL THEN 'invalid_date' WHEN workout_date > race_date THEN 'post_race' END AS drop_reason
    FROM typed
), issues AS (
    SELECT response_id, CAST(week_pos AS INTEGER) AS week_pos, CAST(NULL AS INTEGER) AS workout_pos, 0 AS step,
           'week_without_workouts' AS code
    FROM weeks
    WHERE NOT (json_type(week_json) = 'OBJECT' AND json_type(week_json, '$.workouts') = 'ARRAY')
       OR json_array_length(week_json, '$.workouts') = 0
    UNION ALL
    SELECT response_id, week_pos, workout_pos, 1,
           coalesce(drop_reason, CASE WHEN NOT coalesce(is_rest_day, false)
                                       AND list_contains(blocked_days, lower(strftime(workout_date, '%A'))) THEN 'blocked_day' END)
    FROM judged
    UNION ALL
    SELECT response_id, week_pos, NULL, 2, 'week_emptied' FROM judged GROUP BY response_id, week_pos
    HAVING count(*) FILTER (WHERE drop_reason IS NULL) = 0
    UNION ALL
    SELECT d.response_id, NULL, NULL, 3,
           CASE WHEN k.response_id IS NULL THEN 'rejected' WHEN NOT k.has_race_day THEN 'race_day_added' END
    FROM docs d LEFT JOIN (
        SELECT response_id, bool_or(workout_date = race_date) AS has_race_day FROM judged WHERE drop_reason IS NULL GROUP BY response_id
    ) k ON k.response_id = d.response_id
)
SELECT response_id,
       CAST(row_number() OVER (PARTITION BY response_id ORDER BY week_pos NULLS LAST, step, workout_pos NULLS LAST) AS INTEGER) AS seq,
       code, week_pos, workout_pos
FROM issues WHERE code IS NOT NULL
