WITH timed AS (
    SELECT floor(voting_time / 900)::BIGINT * 900 AS slot, party_name, voter_id
    FROM votes JOIN {candidate_lookup} USING (candidate_id)
),
grid AS (
    SELECT party_name, unnest((SELECT list(DISTINCT slot) FROM timed)) AS slot
    FROM (SELECT DISTINCT party_name FROM timed)
),
totals AS (
    SELECT make_timestamp(slot * 1000000) AS slot_start, party_name, count(voter_id) AS slot_votes,
           (sum(count(voter_id)) OVER (PARTITION BY party_name ORDER BY slot))::BIGINT AS running_votes
    FROM grid LEFT JOIN timed USING (slot, party_name)
    GROUP BY slot, party_name
)
SELECT *, running_votes / sum(running_votes) OVER (PARTITION BY slot_start) AS running_fraction FROM totals
