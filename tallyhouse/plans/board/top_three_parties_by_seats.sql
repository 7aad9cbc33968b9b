SELECT (row_number() OVER (ORDER BY leading_constituencies_count DESC, party_name))::INTEGER AS place,
       party_name, leading_constituencies_count
FROM {constituencies_led_per_party}
WHERE leading_constituencies_count > 0
QUALIFY place <= 3
