SELECT constituency_id, count(id) AS votes_polled FROM {decoded_ballots} GROUP BY constituency_id
