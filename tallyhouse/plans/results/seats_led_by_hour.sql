WITH timed AS (
    SELECT floor(voting_time / 3600)::BIGINT * 3600 + 3600 AS counted_at, constituency_id, candidate_id, party_name,
           count(*) AS ballots
    FROM votes JOIN {candidate_lookup} USING (candidate_id)
    GROUP BY ALL
),
leaders AS (
    SELECT moment, party_name
    FROM (SELECT *, unnest((SELECT list(DISTINCT counted_at) FROM timed)) AS moment FROM timed)
    WHERE counted_at <= moment
    GROUP BY moment, constituency_id, candidate_id, party_name
    QUALIFY row_number() OVER (PARTITION BY moment, constituency_id ORDER BY sum(ballots) DESC, candidate_id) = 1
)
SELECT make_timestamp(moment * 1000000) AS hour_end, party_name, count(*) AS seats_led FROM leaders GROUP BY ALL
