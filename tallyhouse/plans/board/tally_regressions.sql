SELECT msg_offset, constituency_id, candidate_id, vote_count,
       max(vote_count) OVER (
           PARTITION BY constituency_id, candidate_id
           ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS earlier_max
FROM {decoded_updates}
QUALIFY vote_count < earlier_max
