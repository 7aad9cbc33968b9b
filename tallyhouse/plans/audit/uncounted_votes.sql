SELECT candidate_id,
       CASE WHEN candidates.id IS NULL THEN 'unknown_candidate'
            WHEN constituencies.id IS NULL THEN 'no_constituency'
            ELSE 'no_party' END AS reason,
       count(*) AS ballot_count
FROM {decoded_ballots} AS ballot
LEFT JOIN candidates ON candidates.id = candidate_id
LEFT JOIN constituencies ON constituencies.id = candidates.constituency_id
LEFT JOIN parties ON parties.id = party_id
WHERE ballot.id IS NOT NULL AND (constituencies.id IS NULL OR parties.id IS NULL)
GROUP BY ALL
