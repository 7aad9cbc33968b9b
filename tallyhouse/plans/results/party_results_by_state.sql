WITH runners AS (
    SELECT state, party_id, party_name, constituency_id, count(voter_id) AS ballots,
           count(voter_id) > 0
               AND row_number() OVER (PARTITION BY constituency_id ORDER BY count(voter_id) DESC, candidate_id) = 1
               AS leads
    FROM {candidate_lookup} LEFT JOIN votes USING (candidate_id)
    GROUP BY state, party_id, party_name, constituency_id, candidate_id
)
SELECT state, party_id, party_name, count(DISTINCT constituency_id) AS seats_contested,
       count(*) FILTER (leads) AS seats_led, sum(ballots)::BIGINT AS vote_count,
       sum(ballots) / nullif(sum(sum(ballots)) OVER (PARTITION BY state), 0) AS vote_fraction
FROM (SELECT * FROM runners UNION ALL SELECT * REPLACE (NULL AS state) FROM runners)
GROUP BY state, party_id, party_name
