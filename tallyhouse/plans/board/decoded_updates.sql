-- The tally updates that name a candidate and an integer count.
SELECT msg_offset, body ->> '$.constituency_id' AS constituency_id, body ->> '$.candidate_id' AS candidate_id,
       CASE WHEN json_type(body, '$.vote_count') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(body ->> '$.vote_count' AS BIGINT) END AS vote_count,
       body ->> '$.party_name' AS party_name, body ->> '$.constituency_name' AS constituency_name,
       body ->> '$.candidate_name' AS candidate_name, body ->> '$.state' AS state
FROM (SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value END AS body FROM tally_messages)
WHERE candidate_id IS NOT NULL AND vote_count IS NOT NULL
