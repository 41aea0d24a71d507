WITH RECURSIVE document_words AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT serial, array_to_string(words[place:place + 3], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 2, 2))) AS place FROM document_words WHERE len(words) > 0)
), sized AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY serial) AS n_shingles FROM shingles
), links AS MATERIALIZED (
    SELECT ours.serial, theirs.serial AS other
    FROM sized AS ours JOIN sized AS theirs USING (shingle)
    GROUP BY ours.serial, theirs.serial, ours.n_shingles, theirs.n_shingles
    HAVING 100 * count(*) >= 80 * (ours.n_shingles + theirs.n_shingles - count(*))
), reachable AS (
    SELECT serial, doc_id AS reached FROM document_words
    UNION
    SELECT other, reached FROM reachable JOIN links USING (serial)
)
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM document_words
LEFT JOIN (SELECT DISTINCT serial, n_shingles FROM sized) USING (serial)
JOIN (SELECT serial, min(reached) AS component_id FROM reachable GROUP BY serial) USING (serial)
