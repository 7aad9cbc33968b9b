SELECT constituencies.state, count(voters.id) AS electors, count(senders.id) AS voted,
       count(senders.id) / nullif(count(voters.id), 0) AS turnout
FROM constituencies
LEFT JOIN voters ON voters.constituency_id = constituencies.id
LEFT JOIN (SELECT DISTINCT id FROM {decoded_ballots}) AS senders ON senders.id = voters.id
GROUP BY constituencies.state
