WITH counts AS (
    SELECT seat.id AS constituency_id, seat.name AS constituency_name, seat.state,
           count(roll.id) AS electors, count(*) FILTER (has_voted) AS voted
    FROM constituencies AS seat LEFT JOIN {roll_with_votes} AS roll ON roll.constituency_id = seat.id
    GROUP BY ALL
)
SELECT *, voted / nullif(electors, 0) AS turnout,
       sum(voted) OVER same_state / nullif(sum(electors) OVER same_state, 0) AS state_turnout
FROM counts
WINDOW same_state AS (PARTITION BY state)
