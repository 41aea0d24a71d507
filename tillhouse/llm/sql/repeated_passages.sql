WITH document_words AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), repeated_windows AS (
    SELECT serial, place
    FROM (SELECT *, unnest(range(1, len(words) - 33)) AS place FROM document_words)
    QUALIFY count(*) OVER (PARTITION BY md5(array_to_string(words[place:place + 34], ' '))) > 1
), removed AS (
    SELECT DISTINCT serial, unnest(range(place, place + 35)) AS place FROM repeated_windows
), remainders AS (
    SELECT serial, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS remainder
    FROM (SELECT serial, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM document_words)
    ANTI JOIN removed USING (serial, place)
    GROUP BY serial
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(remainder, '')) AS kept_sha256
FROM document_words LEFT JOIN remainders USING (serial)
