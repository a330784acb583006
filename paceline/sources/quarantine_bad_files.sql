-- Activity-folder files that could not be decoded or are empty.
SELECT athlete_id, source_path,
       regexp_extract(source_path, '([^/]*)$', 1) AS source_file,
       coalesce(decode_error, 'EmptyFileError: file has no bytes') AS _parse_error
FROM fit_files
WHERE decode_error IS NOT NULL OR size_bytes = 0
