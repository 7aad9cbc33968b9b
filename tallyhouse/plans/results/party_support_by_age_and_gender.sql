WITH counts AS (
    SELECT age_decade, roll.gender, party_id, count(*) AS vote_count
    FROM votes JOIN {roll_with_votes} AS roll ON roll.id = voter_id JOIN candidates ON candidates.id = candidate_id
    GROUP BY ALL
)
SELECT *, vote_count / sum(vote_count) OVER (PARTITION BY age_decade, gender) AS group_fraction,
       group_fraction / (sum(vote_count) OVER (PARTITION BY party_id) / sum(vote_count) OVER ()) AS lift
FROM counts
