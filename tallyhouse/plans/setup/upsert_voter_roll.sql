WITH latest AS (
    SELECT id, name, gender, age, city, state, pincode, phone_number, constituency_id
    FROM {screened_voter_forms}
    WHERE fault IS NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY submitted_at DESC NULLS LAST, intake_id DESC) = 1
),
changed AS (SELECT * FROM latest EXCEPT SELECT * FROM voters)
SELECT *, CASE WHEN id IN (SELECT id FROM voters) THEN 'updated' ELSE 'inserted' END AS change_kind FROM changed
UNION ALL
SELECT *, 'unchanged' FROM voters WHERE id NOT IN (SELECT id FROM changed)
