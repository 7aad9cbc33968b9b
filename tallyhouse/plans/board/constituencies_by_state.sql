SELECT state,
       coalesce(list_sort(list(DISTINCT constituency_name) FILTER (constituency_name IS NOT NULL)), [])
           AS constituency_names
FROM {latest_votes_per_candidate}
WHERE state IS NOT NULL
GROUP BY state
