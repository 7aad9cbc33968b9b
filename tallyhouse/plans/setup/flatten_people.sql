WITH responses AS (
    SELECT DISTINCT ON (response_id) * FROM person_feed WHERE status_code = 200
),
people AS (
    SELECT response_id, person_kind, constituency_id,
           generate_subscripts(results, 1) AS person_no, unnest(results) AS person
    FROM responses
)
SELECT response_id, person_no::INTEGER AS person_no, person_kind, constituency_id,
       CASE WHEN coalesce(person.name.title, person.name.first, person.name.last) IS NOT NULL
            THEN concat_ws(' ', person.name.title, person.name.first, person.name.last) END AS name,
       person.gender AS gender, person.dob.age AS age, person.location.city AS city,
       person.location.state AS state, person.location.postcode::VARCHAR AS pincode,
       person.phone AS phone_number, person.picture.large AS photo_url
FROM people
