SELECT ['age_gender', 'age', 'gender', 'all'][grouping(age_decade, gender) + 1] AS breakdown, age_decade, gender,
       count(*) AS electors, count(*) FILTER (has_voted) AS voted, avg(has_voted::INTEGER) AS turnout
FROM {roll_with_votes}
GROUP BY CUBE (age_decade, gender)
HAVING count(*) > 0
