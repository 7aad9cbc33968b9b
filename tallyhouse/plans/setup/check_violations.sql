SELECT 'candidates' AS table_name, intake_id, 'gender' AS column_name, gender AS bad_value
FROM candidate_intake WHERE gender NOT IN ('male', 'female', 'others')
UNION ALL
SELECT 'voters', intake_id, 'gender', gender FROM voter_intake WHERE gender NOT IN ('male', 'female', 'others')
UNION ALL
SELECT 'voters', intake_id, 'phone_number', phone_number FROM voter_intake WHERE length(phone_number) <> 10
