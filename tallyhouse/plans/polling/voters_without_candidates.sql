SELECT id, constituency_id
FROM voters
WHERE NOT EXISTS (SELECT 1 FROM candidates WHERE candidates.constituency_id = voters.constituency_id)
