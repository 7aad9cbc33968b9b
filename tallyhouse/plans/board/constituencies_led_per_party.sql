SELECT party_name, count(*) AS candidate_count, count(*) FILTER (is_leader) AS leading_constituencies_count
FROM {flagged_standings}
WHERE party_name IS NOT NULL
GROUP BY party_name
