WITH offers AS {offered_rows}
SELECT table_name, source_name, row_id, column_name, length(content)::INTEGER AS value_length,
       CASE WHEN column_name IN ('gender', 'pincode', 'phone_number') THEN 10 ELSE 255 END AS max_length
FROM offers
UNPIVOT (content FOR column_name IN (id, name, gender, city, state, pincode, phone_number, photo_url, party_id,
                                     constituency_id, voter_id, candidate_id))
WHERE value_length > max_length
