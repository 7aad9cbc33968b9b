SELECT page_number, constituency_id, count(*) AS voter_count, candidate_ids
FROM {voter_pages} JOIN {candidates_by_constituency} USING (constituency_id)
GROUP BY page_number, constituency_id, candidate_ids
