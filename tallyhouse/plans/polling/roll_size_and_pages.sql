SELECT count(*) AS voter_count, count(*) // 20 AS full_pages, count(*) % 20 AS leftover_voters FROM voters
