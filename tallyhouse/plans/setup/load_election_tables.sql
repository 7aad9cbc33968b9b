WITH entries AS {read_register_files},
people AS {flatten_people},
loaded_entries AS (
    SELECT DISTINCT list_kind, id
    FROM entries
    WHERE length(id) <= 255 AND length(name) <= 255 AND (list_kind = 'parties' OR length(state) <= 255)
),
loaded_people AS (
    SELECT person_kind
    FROM people
    WHERE length(name) <= 255 AND age IS NOT NULL
      AND coalesce(gender IN ('male', 'female', 'others'), true)
      AND (constituency_id IS NULL
           OR constituency_id IN (SELECT id FROM loaded_entries WHERE list_kind = 'constituencies'))
      AND CASE person_kind
          WHEN 'candidate' THEN coalesce(length(photo_url) <= 255, true)
          ELSE coalesce(length(phone_number) = 10, true) AND coalesce(length(pincode) <= 10, true)
               AND coalesce(length(city) <= 255, true) AND coalesce(length(state) <= 255, true)
          END
),
accounts AS (
    SELECT table_name,
           (SELECT count(*) FROM entries WHERE list_kind = entry_kind)
               + (SELECT count(*) FROM people WHERE person_kind = people_kind) AS offered,
           (SELECT count(*) FROM loaded_entries WHERE list_kind = entry_kind)
               + (SELECT count(*) FROM loaded_people WHERE person_kind = people_kind) AS loaded
    FROM (VALUES ('parties', 'parties', NULL), ('constituencies', 'constituencies', NULL),
                 ('candidates', NULL, 'candidate'), ('voters', NULL, 'voter'), ('votes', NULL, NULL))
         AS kinds (table_name, entry_kind, people_kind)
)
SELECT *, offered - loaded AS refused FROM accounts
