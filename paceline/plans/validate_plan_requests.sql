-- Every plan request validated, with ordered reasons, cleaned lists and defaults.
WITH r AS (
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
FROM v
