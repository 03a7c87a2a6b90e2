WITH RECURSIVE shingles AS MATERIALIZED (
    SELECT doc_id, shingle, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (SELECT DISTINCT doc_id,
                 unnest(list_transform(range(greatest(len(words) - 4, 1)), lambda i: words[i + 1 : i + 5])) AS shingle
          FROM (SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^ \t-\r]+') AS words FROM documents))
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT links.doc_id, reached FROM reach JOIN links ON links.other = reach.doc_id
)
SELECT doc_id, min(reached) AS class_id, (SELECT count(*) FROM links WHERE links.doc_id = reach.doc_id) AS n_links,
       doc_id = min(reached) AS kept
FROM reach GROUP BY doc_id
