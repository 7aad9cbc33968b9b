-- The candidates whose party and constituency both exist, with the ids and names of all three.
SELECT candidates.id AS candidate_id, candidates.name AS candidate_name, gender, age, photo_url,
       party_id, parties.name AS party_name, constituency_id, constituencies.name AS constituency_name, state
FROM candidates
JOIN parties ON parties.id = party_id
JOIN constituencies ON constituencies.id = constituency_id
