-- Every violation of the plan contract in documents that parse as JSON objects.
WITH t AS (
    SELECT response_id, request_id, athlete_id,
           coalesce(array_to_string(flatten(list_transform(
               list_filter(coalesce(output, []), lambda o: o.type = 'message'),
               lambda o: list_transform(
                   list_filter(coalesce(o.content, []), lambda c: c.type = 'output_text' AND c.text IS NOT NULL AND c.text <> ''),
                   lambda c: c.text))), ''), '') AS text
    FROM plan_responses
), docs AS (
    SELECT response_id, text FROM t
    WHERE text <> '' AND coalesce(json_valid(text), false)
      AND json_type(CASE WHEN json_valid(text) THEN text ELSE '{}' END) = 'OBJECT'
), weeks AS (
    SELECT response_id, unnest(wl) AS week_json, CAST(generate_subscripts(wl, 1) AS INTEGER) AS week_pos
    FROM (SELECT *, CAST(json_extract(text, '$.weeks[*]') AS JSON[]) AS wl FROM docs WHERE json_type(text, '$.weeks') = 'ARRAY')
), workouts AS (
    SELECT response_id, week_pos, unnest(ol) AS w, CAST(generate_subscripts(ol, 1) AS INTEGER) AS workout_pos
    FROM (SELECT *, CAST(json_extract(week_json, '$.workouts[*]') AS JSON[]) AS ol FROM weeks
          WHERE json_type(week_json) = 'OBJECT' AND json_type(week_json, '$.workouts') = 'ARRAY')
), keyed AS (
    SELECT response_id, NULL::INTEGER AS week_pos, NULL::INTEGER AS workout_pos, json_keys(text) AS keys, ['plan_title', 'overview', 'weeks'] AS required FROM docs
    UNION ALL
    SELECT response_id, week_pos, NULL, json_keys(week_json), ['week_number', 'week_start', 'week_end', 'focus', 'summary', 'workouts'] FROM weeks WHERE json_type(week_json) = 'OBJECT'
    UNION ALL
    SELECT response_id, week_pos, workout_pos, json_keys(w), ['workout_date', 'discipline', 'title', 'description', 'duration_minutes', 'distance_miles', 'intensity', 'is_rest_day', 'is_cross_training', 'mobility_notes', 'strength_notes', 'injury_notes'] FROM workouts WHERE json_type(w) = 'OBJECT'
), violations AS (
    SELECT response_id, week_pos, workout_pos, unnest(list_filter(required, lambda k: NOT list_contains(keys, k))) AS field, 'missing_key' AS code
    FROM keyed
    UNION ALL
    SELECT response_id, week_pos, workout_pos, unnest(list_filter(keys, lambda k: NOT list_contains(required, k))), 'extra_key' FROM keyed
    UNION ALL
    SELECT response_id, NULL, NULL, 'weeks', 'empty_array' FROM docs
    WHERE json_type(text, '$.weeks') = 'ARRAY' AND json_array_length(text, '$.weeks') = 0
    UNION ALL
    SELECT response_id, week_pos, NULL, 'workouts', 'empty_array' FROM weeks
    WHERE json_type(week_json) = 'OBJECT' AND json_type(week_json, '$.workouts') = 'ARRAY' AND json_array_length(week_json, '$.workouts') = 0
    UNION ALL
    SELECT response_id, week_pos, workout_pos, 'duration_minutes', 'negative' FROM workouts
    WHERE json_type(w) = 'OBJECT' AND TRY_CAST(json_extract_string(w, '$.duration_minutes') AS DOUBLE) < 0
    UNION ALL
    SELECT response_id, week_pos, workout_pos, 'distance_miles', 'negative' FROM workouts
    WHERE json_type(w) = 'OBJECT' AND TRY_CAST(json_extract_string(w, '$.distance_miles') AS DOUBLE) < 0
    UNION ALL
    SELECT response_id, week_pos, workout_pos, 'intensity', 'bad_intensity' FROM workouts
    WHERE json_type(w) = 'OBJECT' AND list_contains(json_keys(w), 'intensity')
      AND NOT coalesce(list_contains(['rest', 'recovery', 'easy', 'steady', 'moderate', 'hard', 'race'], json_extract_string(w, '$.intensity')), false)
)
SELECT response_id, week_pos, workout_pos, field, code FROM violations
