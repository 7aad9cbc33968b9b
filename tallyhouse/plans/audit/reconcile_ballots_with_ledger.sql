WITH sent AS (
    SELECT id AS voter_id, candidate_id, count(*) AS messages, min(voted_time) AS topic_time
    FROM {decoded_ballots}
    WHERE id IS NOT NULL AND candidate_id IS NOT NULL
    GROUP BY ALL
)
SELECT voter_id, candidate_id,
       CASE WHEN messages IS NULL THEN 'ledger_only'
            WHEN voting_time IS NULL THEN 'topic_only'
            WHEN topic_time IS DISTINCT FROM voting_time THEN 'time_differs'
            WHEN messages > 1 THEN 'repeated' END AS status,
       coalesce(messages, 0) AS message_count, topic_time, voting_time AS ledger_time
FROM sent FULL JOIN votes USING (voter_id, candidate_id)
WHERE status IS NOT NULL
