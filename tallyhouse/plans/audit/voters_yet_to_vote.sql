SELECT id, name, constituency_id
FROM voters
WHERE id NOT IN (SELECT voter_id FROM votes) AND id NOT IN (SELECT id FROM {decoded_ballots} WHERE id IS NOT NULL)
