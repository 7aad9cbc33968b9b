WITH RECURSIVE roll AS {normalised_roll},
links AS (
    SELECT one.id, other.id AS other_id
    FROM roll AS one JOIN roll AS other USING (name, age)
    WHERE one.id <> other.id AND (one.phone_number = other.phone_number OR one.pincode = other.pincode)
),
reachable AS (
    SELECT id, other_id FROM links
    UNION
    SELECT reachable.id, links.other_id FROM reachable JOIN links ON links.id = reachable.other_id
),
members AS (
    SELECT id AS voter_id, min(other_id) AS cluster_id, id IN (SELECT votes.voter_id FROM votes) AS voted
    FROM reachable
    GROUP BY id
)
SELECT voter_id, cluster_id, count(*) OVER same_cluster AS cluster_size,
       count(*) FILTER (voted) OVER same_cluster AS entries_voted
FROM members
WINDOW same_cluster AS (PARTITION BY cluster_id)
