SELECT place::INTEGER AS place, party_name, candidate_count, place <= 3 AS in_top_three
FROM (
    SELECT *, row_number() OVER (ORDER BY candidate_count DESC, party_name) AS place
    FROM {constituencies_led_per_party}
)
WHERE place <= 5
