WITH totals AS (
    SELECT party_name, sum(vote_count) AS part, sum(sum(vote_count)) OVER () AS whole
    FROM {latest_votes_per_candidate}
    WHERE party_name IS NOT NULL
    GROUP BY party_name
)
SELECT party_name, part::BIGINT AS vote_share, round(1000 * part / nullif(whole, 0)) / 10 AS vote_share_pct
FROM totals
