SELECT id, constituency_id, earlier // 20 + 1 AS page_number, (earlier % 20 + 1)::INTEGER AS line_number,
       count(*) OVER (PARTITION BY earlier // 20) = 20 AS on_full_page
FROM (SELECT *, row_number() OVER (ORDER BY id) - 1 AS earlier FROM voters)
