WITH ranked AS (
    SELECT constituency_id, id, count(voter_id) AS vote_count,
           row_number() OVER (PARTITION BY constituency_id ORDER BY count(voter_id) DESC, id) AS place
    FROM candidates LEFT JOIN votes ON candidate_id = id
    WHERE constituency_id IS NOT NULL
    GROUP BY constituency_id, id
),
leads AS (
    SELECT leader.constituency_id, leader.id AS leader_id, leader.vote_count AS leader_votes,
           rival.id AS runner_up_id, leader.vote_count - coalesce(rival.vote_count, 0) AS margin,
           (SELECT count(*) FROM voters
            WHERE voters.constituency_id = leader.constituency_id AND voters.id NOT IN (SELECT voter_id FROM votes))
               AS outstanding_voters
    FROM ranked AS leader
    LEFT JOIN ranked AS rival ON rival.constituency_id = leader.constituency_id AND rival.place = 2
    WHERE leader.place = 1 AND leader.vote_count > 0
)
SELECT *, margin > outstanding_voters OR runner_up_id IS NULL AS beyond_reach FROM leads
