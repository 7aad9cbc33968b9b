-- Each nomination with the first constraint that it breaks by itself, if any.
SELECT *,
       CASE WHEN id IS NULL OR name IS NULL OR age IS NULL THEN 'null_value'
            WHEN length(gender) > 10
              OR greatest(length(id), length(name), length(photo_url), length(party_id), length(constituency_id)) > 255
                THEN 'too_long'
            WHEN gender NOT IN ('male', 'female', 'others') THEN 'check_failed'
            WHEN (party_id IS NOT NULL AND party_id NOT IN (SELECT id FROM parties))
              OR (constituency_id IS NOT NULL AND constituency_id NOT IN (SELECT id FROM constituencies))
                THEN 'unknown_parent'
       END AS fault
FROM candidate_intake
