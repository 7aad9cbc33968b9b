-- Every ballot message with its eleven fields; voted_time is in epoch seconds.
SELECT msg_offset, msg_time, body ->> '$.id' AS id, body ->> '$.name' AS name, body ->> '$.gender' AS gender,
       CASE WHEN json_type(body, '$.age') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(body ->> '$.age' AS INTEGER) END AS age,
       body ->> '$.city' AS city, body ->> '$.state' AS state, body ->> '$.pincode' AS pincode,
       body ->> '$.phone_number' AS phone_number, body ->> '$.constituency_id' AS constituency_id,
       body ->> '$.candidate_id' AS candidate_id,
       CASE WHEN json_type(body, '$.voted_time') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(body ->> '$.voted_time' AS INTEGER) END AS voted_time
FROM (SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value END AS body FROM ballot_messages)
