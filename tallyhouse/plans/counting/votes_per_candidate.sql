SELECT ballot.constituency_id, candidate_id, count(id) AS vote_count,
       party_name, constituency_name, candidate_name, lookup.state
FROM {decoded_ballots} AS ballot JOIN {candidate_lookup} AS lookup USING (candidate_id)
GROUP BY ALL
