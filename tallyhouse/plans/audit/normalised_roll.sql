-- The roll with names in lower case, without outer spaces or runs of spaces.
SELECT * REPLACE (regexp_replace(trim(lower(name), ' '), ' +', ' ', 'g') AS name) FROM voters
