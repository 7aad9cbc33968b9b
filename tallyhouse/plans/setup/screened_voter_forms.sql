-- Each voter form with the first constraint that it breaks by itself, if any.
SELECT *,
       CASE WHEN id IS NULL OR name IS NULL OR age IS NULL THEN 'null_value'
            WHEN greatest(length(gender), length(pincode), length(phone_number)) > 10
              OR greatest(length(id), length(name), length(city), length(state), length(constituency_id)) > 255
                THEN 'too_long'
            WHEN gender NOT IN ('male', 'female', 'others') OR length(phone_number) <> 10 THEN 'check_failed'
            WHEN constituency_id IS NOT NULL AND constituency_id NOT IN (SELECT id FROM constituencies)
                THEN 'unknown_parent'
       END AS fault
FROM voter_intake
