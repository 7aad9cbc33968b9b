SELECT party_name, vote_share FROM {party_vote_share} ORDER BY vote_share DESC, party_name LIMIT 1
