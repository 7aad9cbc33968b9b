-- levenshtein counts bytes, so it only narrows the pairs down; single edits are then tried by code point.
WITH roll AS {normalised_roll},
close_pairs AS (
    SELECT low.id AS voter_id, high.id AS other_voter_id, low.name AS one, high.name AS other
    FROM roll AS low JOIN roll AS high USING (pincode, age)
    WHERE low.id < high.id AND levenshtein(low.name, high.name) <= 4
),
trials AS (SELECT *, unnest(range(greatest(length(one), length(other)) + 1)) AS kept FROM close_pairs)
SELECT DISTINCT voter_id, other_voter_id, (one <> other)::INTEGER AS edits
FROM trials
WHERE left(one, kept) = left(other, kept)
  AND (substr(one, kept + 2) IN (substr(other, kept + 1), substr(other, kept + 2))
       OR substr(one, kept + 1) = substr(other, kept + 2))
