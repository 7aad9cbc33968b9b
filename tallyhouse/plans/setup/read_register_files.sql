WITH arrays AS (
    SELECT file_name, list_kind,
           json_extract(CASE WHEN json_valid(file_text) THEN file_text END, '$[*]') AS entries
    FROM register_files
),
entries AS (
    SELECT file_name, list_kind, generate_subscripts(entries, 1) AS entry_no, unnest(entries) AS entry
    FROM arrays
)
SELECT file_name, entry_no::INTEGER AS entry_no, list_kind,
       entry ->> '$.id' AS id, entry ->> '$.name' AS name, entry ->> '$.state' AS state
FROM entries
QUALIFY bool_and(json_type(entry) IS NOT DISTINCT FROM 'OBJECT') OVER (PARTITION BY file_name)
