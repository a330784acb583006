-- Status and headline fields of every stored response: text of 'output_text' parts of 'message' items, parsed as JSON.
WITH t AS (
    SELECT response_id, request_id, athlete_id,
           coalesce(array_to_string(flatten(list_transform(
               list_filter(coalesce(output, []), lambda o: o.type = 'message'),
               lambda o: list_transform(
                   list_filter(coalesce(o.content, []), lambda c: c.type = 'output_text' AND c.text IS NOT NULL AND c.text <> ''),
                   lambda c: c.text))), ''), '') AS text
    FROM plan_responses
), s AS (
    SELECT *, CASE WHEN text = '' THEN 'no_text'
                   WHEN NOT coalesce(json_valid(text), false) THEN 'bad_json'
                   WHEN json_type(CASE WHEN json_valid(text) THEN text ELSE '{}' END) <> 'OBJECT' THEN 'bad_json'
                   ELSE 'ok' END AS status
    FROM t
)
SELECT response_id, request_id, athlete_id, status,
       CASE WHEN status = 'ok' THEN json_extract_string(text, '$.plan_title') END AS plan_title,
       CASE WHEN status = 'ok' THEN json_extract_string(text, '$.overview') END AS overview,
       CASE WHEN status = 'ok' AND json_type(text, '$.weeks') = 'ARRAY' THEN CAST(json_array_length(text, '$.weeks') AS INTEGER) END AS week_count,
       CASE WHEN status = 'ok' AND json_type(text, '$.weeks') = 'ARRAY' THEN CAST(coalesce(list_sum(list_transform(
           CAST(json_extract(text, '$.weeks[*]') AS JSON[]),
           lambda w: CASE WHEN json_type(w, '$.workouts') = 'ARRAY' THEN json_array_length(w, '$.workouts') ELSE 0 END)), 0) AS INTEGER) END AS workout_count
FROM (SELECT * REPLACE (CASE WHEN status = 'ok' THEN text ELSE '{}' END AS text) FROM s)
