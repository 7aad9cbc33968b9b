-- Each voter with their age decade and whether the ledger holds a vote of theirs.
SELECT *, (floor(age / 10) * 10)::INTEGER AS age_decade, id IN (SELECT voter_id FROM votes) AS has_voted FROM voters
