WITH messages AS (
    SELECT *, CASE WHEN json_valid(msg_value)
                   THEN CASE WHEN json_type(msg_value) = 'OBJECT' THEN msg_value END END AS body
    FROM (SELECT 'ballot_messages' AS topic, * FROM ballot_messages
          UNION ALL BY NAME
          SELECT 'tally_messages' AS topic, * FROM tally_messages)
),
updates AS (
    SELECT *, CASE WHEN json_type(body, '$.vote_count') IN ('BIGINT', 'UBIGINT')
                   THEN TRY_CAST(body ->> '$.vote_count' AS BIGINT) END AS vote_count
    FROM messages
    WHERE topic = 'tally_messages' AND body IS NOT NULL
),
faults AS (
    SELECT topic, msg_offset, msg_time, 'unreadable' AS fault FROM messages WHERE body IS NULL
    UNION ALL
    SELECT topic, msg_offset, msg_time, unnest([
        CASE WHEN id IS NULL THEN 'no_id' END,
        CASE WHEN candidate_id IS NULL THEN 'no_candidate_id' END,
        CASE WHEN voted_time IS NULL THEN 'no_voted_time' END,
        CASE WHEN constituency_id IS NULL THEN 'no_constituency_id' END,
        CASE WHEN id IS NOT NULL AND id IS DISTINCT FROM msg_key THEN 'wrong_key' END,
        CASE WHEN voted_time > floor(epoch(msg_time)) THEN 'future_time' END])
    FROM messages JOIN {decoded_ballots} USING (msg_offset, msg_time)
    WHERE topic = 'ballot_messages' AND body IS NOT NULL
    UNION ALL
    SELECT topic, msg_offset, msg_time, unnest([
        CASE WHEN (body ->> '$.constituency_id') IS NULL THEN 'no_constituency_id' END,
        CASE WHEN (body ->> '$.candidate_id') IS NULL THEN 'no_candidate_id' END,
        CASE WHEN (body ->> '$.party_name') IS NULL THEN 'no_party_name' END,
        CASE WHEN (body ->> '$.constituency_name') IS NULL THEN 'no_constituency_name' END,
        CASE WHEN (body ->> '$.candidate_name') IS NULL THEN 'no_candidate_name' END,
        CASE WHEN (body ->> '$.state') IS NULL THEN 'no_state' END,
        CASE WHEN vote_count IS NULL THEN 'no_vote_count' WHEN vote_count < 0 THEN 'negative_count' END])
    FROM updates
)
SELECT topic, date_trunc('hour', make_timestamp(epoch_us(msg_time))) AS arrival_hour, fault,
       count(*) AS message_count, min(msg_offset) AS first_offset
FROM faults
WHERE fault IS NOT NULL
GROUP BY ALL
