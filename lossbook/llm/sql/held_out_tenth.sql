-- The CRC-32 of the id as text, one bit per step, because DuckDB has no such function.
WITH RECURSIVE steps (doc_id, digits, done, state) AS (
    SELECT doc_id, doc_id::VARCHAR, 0, 4294967295 FROM documents
    UNION ALL
    SELECT doc_id, digits, done + 1,
        xor(state >> 1, 3988292384 * (xor(state, ascii(digits[done // 8 + 1]) >> (done % 8)) & 1))
    FROM steps
    WHERE done < 8 * length(digits)
)
SELECT doc_id, xor(state, 4294967295) % 10 = 0 AS held_out
FROM steps
WHERE done = 8 * length(digits)
