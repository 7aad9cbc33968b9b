WITH counted AS (
    SELECT candidate_id
    FROM votes JOIN voters ON voters.id = voter_id JOIN candidates ON candidates.id = candidate_id
    WHERE voters.constituency_id = candidates.constituency_id
    QUALIFY row_number() OVER (PARTITION BY voter_id ORDER BY voting_time, candidate_id) = 1
),
counts AS (
    SELECT constituency_id, candidates.id AS candidate_id, candidates.name AS candidate_name,
           parties.name AS party_name,
           (SELECT count(*) FROM counted WHERE counted.candidate_id = candidates.id) AS vote_count
    FROM candidates LEFT JOIN parties ON parties.id = party_id
    WHERE constituency_id IS NOT NULL
)
SELECT *, vote_count / nullif(sum(vote_count) OVER seat, 0) AS vote_fraction,
       (rank() OVER (PARTITION BY constituency_id ORDER BY vote_count DESC))::INTEGER AS place,
       CASE WHEN sum(vote_count) OVER seat = 0 THEN 'no_votes'
            WHEN vote_count < max(vote_count) OVER seat THEN 'lost'
            WHEN count(*) OVER (PARTITION BY constituency_id, vote_count) > 1 THEN 'tied'
            ELSE 'won' END AS outcome
FROM counts
WINDOW seat AS (PARTITION BY constituency_id)
