SELECT row_number() OVER (ORDER BY vote_count DESC, candidate_id) AS place,
       constituency_name, candidate_name, party_name, vote_count
FROM {latest_votes_per_candidate}
WHERE constituency_name = 'Tessomar'
