WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other_id, 2 * count(*) = a.size + b.size AS same_set
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reach(doc_id, reached_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reach.doc_id, other_id FROM reach JOIN links ON reached_id = links.doc_id
), grouped AS (
    SELECT doc_id, min(reached_id) AS component_id FROM reach GROUP BY doc_id
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = grouped.doc_id) AS n_shingles,
    component_id,
    coalesce((SELECT min(other_id) FROM links WHERE links.doc_id = grouped.doc_id AND same_set), doc_id) AS set_id,
    count(*) OVER (PARTITION BY component_id) AS component_size
FROM grouped
