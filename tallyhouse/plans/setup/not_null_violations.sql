SELECT table_name, source_name, row_id, column_name
FROM {offered_rows}
JOIN (VALUES ('parties', 'name'), ('constituencies', 'name'), ('constituencies', 'state'), ('candidates', 'name'),
             ('candidates', 'age'), ('voters', 'name'), ('voters', 'age'), ('votes', 'voting_time'))
     AS required (table_name, column_name) USING (table_name)
WHERE CASE column_name WHEN 'name' THEN name IS NULL WHEN 'state' THEN state IS NULL
                       WHEN 'age' THEN age IS NULL ELSE voting_time IS NULL END
