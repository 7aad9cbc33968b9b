WITH standings AS {latest_votes_per_candidate},
shown AS (
    SELECT state AS chosen_state, NULL AS chosen_constituency, * FROM standings WHERE state IS NOT NULL
    UNION ALL
    SELECT menu.state, menu.constituency_name, standings.*
    FROM (SELECT DISTINCT state, constituency_name FROM standings WHERE state IS NOT NULL) AS menu
    JOIN standings ON standings.constituency_name = menu.constituency_name
)
SELECT chosen_state, chosen_constituency,
       row_number() OVER (PARTITION BY chosen_state, chosen_constituency ORDER BY vote_count DESC, candidate_id) AS place,
       candidate_id, constituency_name, candidate_name, party_name, vote_count
FROM shown
