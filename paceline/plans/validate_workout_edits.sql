-- Every workout edit cleaned (text trimmed, NULL text as '', NULL flags false) with ordered rejection reasons.
WITH e AS (
    SELECT edit_id, athlete_id, response_id, week_index, workout_index, edited_at,
           CASE WHEN regexp_full_match(workout_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(workout_date AS DATE) END AS workout_date,
           coalesce(regexp_replace(regexp_replace(discipline, '^[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ''), '[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', ''), '') AS discipline,
           coalesce(regexp_replace(regexp_replace(title, '^[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ''), '[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', ''), '') AS title,
           coalesce(regexp_replace(regexp_replace(description, '^[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ''), '[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', ''), '') AS description,
           coalesce(regexp_replace(regexp_replace(intensity, '^[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ''), '[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', ''), '') AS intensity,
           coalesce(regexp_replace(regexp_replace(mobility_notes, '^[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ''), '[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', ''), '') AS mobility_notes,
           coalesce(regexp_replace(regexp_replace(strength_notes, '^[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ''), '[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', ''), '') AS strength_notes,
           coalesce(regexp_replace(regexp_replace(injury_notes, '^[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ''), '[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', ''), '') AS injury_notes,
           duration_minutes, distance_miles,
           coalesce(is_rest_day, false) AS is_rest_day, coalesce(is_cross_training, false) AS is_cross_training
    FROM workout_edits
), r AS (
    SELECT *, list_filter([CASE WHEN workout_date IS NULL THEN 'workout_date' END,
                           CASE WHEN discipline = '' THEN 'discipline' END,
                           CASE WHEN title = '' THEN 'title' END,
                           CASE WHEN duration_minutes < 0 THEN 'duration_minutes' END,
                           CASE WHEN distance_miles < 0 THEN 'distance_miles' END], lambda x: x IS NOT NULL) AS reasons
    FROM e
)
SELECT edit_id, athlete_id, response_id, week_index, workout_index, edited_at, len(reasons) = 0 AS valid, reasons,
       workout_date, discipline, title, description, duration_minutes, distance_miles, intensity, is_rest_day,
       is_cross_training, mobility_notes, strength_notes, injury_notes
FROM r
