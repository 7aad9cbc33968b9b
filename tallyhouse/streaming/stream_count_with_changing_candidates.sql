WITH versions AS (
    SELECT NULL::BIGINT AS intake_id, id, name, party_id, constituency_id FROM candidates
    UNION ALL
    SELECT intake_id, id, name, party_id, constituency_id FROM {screened_nominations} WHERE fault IS NULL
),
nominees AS (
    SELECT id, party_id, constituency_id,
           first_value(name) OVER (PARTITION BY id, party_id, constituency_id ORDER BY intake_id DESC NULLS LAST)
               AS latest_name
    FROM versions
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY intake_id NULLS FIRST) = 1
)
SELECT ballot.constituency_id, candidate_id, count(ballot.id) AS vote_count, parties.name AS party_name,
       seat.name AS constituency_name, latest_name AS candidate_name, seat.state
FROM {decoded_ballots} AS ballot
JOIN nominees ON nominees.id = candidate_id
JOIN parties ON parties.id = party_id
JOIN constituencies AS seat ON seat.id = nominees.constituency_id
GROUP BY ALL
