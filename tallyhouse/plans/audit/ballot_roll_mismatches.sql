WITH details AS (
    SELECT msg_offset,
           unnest(['name', 'gender', 'age', 'city', 'state', 'pincode', 'phone_number', 'constituency_id'])
               AS field_name,
           id AS voter_id,
           unnest([sent.name, sent.gender, sent.age::VARCHAR, sent.city, sent.state, sent.pincode,
                   sent.phone_number, sent.constituency_id]) AS ballot_value,
           unnest([roll.name, roll.gender, roll.age::VARCHAR, roll.city, roll.state, roll.pincode,
                   roll.phone_number, roll.constituency_id]) AS roll_value
    FROM {decoded_ballots} AS sent JOIN voters AS roll USING (id)
)
SELECT * FROM details WHERE ballot_value IS DISTINCT FROM roll_value
