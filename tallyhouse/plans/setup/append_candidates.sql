SELECT intake_id, id,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN id IN (SELECT id FROM candidates) THEN 'existing_id'
            WHEN intake_id > min(intake_id) OVER (PARTITION BY id, fault) THEN 'repeated_id'
            ELSE 'loaded' END AS outcome
FROM {screened_nominations}
