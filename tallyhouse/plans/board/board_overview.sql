SELECT party_name, candidate_count, leading_constituencies_count AS seats_led, vote_share, vote_share_pct,
       party_name = (SELECT party_name FROM {leading_party}) AS is_leading_party
FROM {constituencies_led_per_party} JOIN {party_vote_share} USING (party_name)
