WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[place : place + 4], ' ')
                                    FOR place IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS overlap
        FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL
    ) JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * overlap >= 75 * (a.size + b.size - overlap)
), reached(one, reaches) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.one, other FROM reached JOIN links ON links.one = reaches
)
SELECT doc_id, size AS n_shingles, (SELECT min(reaches) FROM reached WHERE one = doc_id) AS component_id FROM sizes
