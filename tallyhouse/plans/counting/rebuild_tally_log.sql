WITH batches AS (
    SELECT date_trunc('minute', make_timestamp(epoch_us(msg_time))) AS batch_start, constituency_id, candidate_id,
           count(id) AS ballots
    FROM {decoded_ballots}
    GROUP BY ALL
)
SELECT batch_start, batches.constituency_id, candidate_id,
       (sum(ballots) OVER (PARTITION BY batches.constituency_id, candidate_id ORDER BY batch_start))::BIGINT
           AS vote_count,
       party_name, constituency_name, candidate_name, state
FROM batches JOIN {candidate_lookup} USING (candidate_id)
