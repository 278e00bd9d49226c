-- uses: lower_case_words
WITH RECURSIVE placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM lower_case_words
), held AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM lower_case_words LEFT JOIN held USING (doc_id)
    GROUP BY doc_id
), sharing AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS common
    FROM held one JOIN held other USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT a, b
    FROM sharing JOIN sizes one ON one.doc_id = a JOIN sizes other ON other.doc_id = b
    WHERE 100 * common >= 75 * (one.n_shingles + other.n_shingles - common)
), reached (doc_id, member) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = member
)
SELECT doc_id, n_shingles, min(member) AS component_id, doc_id = min(member) AS kept
FROM reached JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
