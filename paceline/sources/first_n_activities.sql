-- Each athlete's first 5 readable activity files in path order, for sessions and (with records) for samples.
WITH readable AS (
    SELECT athlete_id, source_path FROM fit_files
    WHERE file_id.type = 'activity' AND size_bytes > 0 AND decode_error IS NULL
), with_records AS (
    SELECT * FROM readable r WHERE EXISTS (SELECT 1 FROM fit_records x WHERE x.athlete_id = r.athlete_id AND x.source_path = r.source_path)
), ranked AS (
    SELECT athlete_id, 'sessions' AS kind, row_number() OVER (PARTITION BY athlete_id ORDER BY source_path) AS rank, source_path FROM readable
    UNION ALL
    SELECT athlete_id, 'samples', row_number() OVER (PARTITION BY athlete_id ORDER BY source_path), source_path FROM with_records
)
SELECT athlete_id, kind, CAST(rank AS INTEGER) AS rank, source_path FROM ranked WHERE rank <= 5
