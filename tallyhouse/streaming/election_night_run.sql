WITH standings AS (
    SELECT *
    FROM {votes_per_candidate}
    QUALIFY row_number() OVER (PARTITION BY candidate_id ORDER BY vote_count DESC, constituency_id NULLS LAST) = 1
),
totals AS (
    SELECT party_name, count(*) AS candidate_count,
           count(*) FILTER (place = 1 AND constituency_id IS NOT NULL) AS seats_led,
           sum(vote_count)::BIGINT AS vote_share
    FROM (
        SELECT *, row_number() OVER (PARTITION BY constituency_id ORDER BY vote_count DESC, candidate_id) AS place
        FROM standings
    )
    GROUP BY party_name
)
SELECT *, round(1000 * vote_share / nullif(sum(vote_share) OVER (), 0)) / 10 AS vote_share_pct,
       row_number() OVER (ORDER BY vote_share DESC, party_name) = 1 AS is_leading_party
FROM totals
