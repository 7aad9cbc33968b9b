SELECT table_name, coalesce(id, voter_id) AS key_id, candidate_id AS second_key_id,
       CASE WHEN coalesce(id, voter_id) IS NULL OR (table_name = 'votes' AND candidate_id IS NULL)
            THEN 'null_key' ELSE 'repeated_key' END AS problem,
       count(*) AS row_count
FROM {offered_rows}
GROUP BY 1, 2, 3, 4
HAVING problem = 'null_key' OR row_count > 1
