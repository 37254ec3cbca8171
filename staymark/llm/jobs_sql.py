"""Brute-force DuckDB SQL reference queries for some of the corpus jobs. They assume unique ids."""

_CLUSTER_CTES = """
reached(id, other) AS (
    SELECT id, id FROM everyone
    UNION
    SELECT links.id, reached.other
    FROM links JOIN reached ON links.other = reached.id
    WHERE reached.other < links.id
),
classes AS (
    SELECT id, coalesce(n_links, 0) AS n_links, class_id, id = class_id AS kept
    FROM (SELECT id, min(other) AS class_id FROM reached GROUP BY id)
    LEFT JOIN (SELECT id, count(*) AS n_links FROM links GROUP BY id) USING (id)
)
"""

NEAR_DUPLICATE_TEXTS = rf"""
WITH RECURSIVE everyone AS (
    SELECT doc_id AS id, regexp_extract_all(lower(text), '[^\pZ\x09-\x0D\x1C-\x1F\x85]+') AS words
    FROM documents
),
placed AS (
    SELECT id, len(words) AS length, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM everyone
),
shingles AS (
    SELECT DISTINCT id, string_agg(word, ' ') OVER five_words AS shingle
    FROM placed
    WINDOW five_words AS (PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(length - 5, 0)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY id) AS size FROM shingles),
links AS (
    SELECT a.id, b.id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.id <> b.id
    GROUP BY a.id, b.id, a.size, b.size
    HAVING count(*) >= 0.8 * (a.size + b.size - count(*))
),
{_CLUSTER_CTES}
SELECT id AS doc_id, n_links, class_id, kept FROM classes
"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
WITH RECURSIVE everyone AS (
    SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings
),
usable AS MATERIALIZED (
    SELECT * FROM everyone
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector)
        AND len([x FOR x IN vector IF x <> 0]) > 0
),
links AS (
    SELECT a.id, b.id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.id <> b.id
    WHERE CASE WHEN len(a.vector) = len(b.vector)
        THEN list_cosine_similarity(a.vector, b.vector) >= 0.93 END
),
{_CLUSTER_CTES}
SELECT id AS vec_id, n_links, class_id AS component_id, kept FROM classes
"""

REPEATED_PASSAGES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS words
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
judged AS (
    SELECT *, words IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY words) AS repeated
    FROM windows
),
covered AS (
    SELECT *, bool_or(repeated) OVER behind AS removed
    FROM judged
    WINDOW behind AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 12 PRECEDING AND CURRENT ROW)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

INFILLING_EXAMPLES = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS units,
        len(units) AS n,
        [('0x' || substr(sha256('42:' || doc_id), 8 * i + 1, 8))::BIGINT FOR i IN range(4)] AS h
    FROM documents
),
cut AS (
    SELECT *, list_sort([h[1] % (n + 1), h[2] % (n + 1)]) AS cuts,
        coalesce(array_to_string(units[1:cuts[1]], ''), '') AS head,
        coalesce(array_to_string(units[cuts[1] + 1:cuts[2]], ''), '') AS middle,
        coalesce(array_to_string(units[cuts[2] + 1:n], ''), '') AS tail,
        CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 50 THEN 'plain'
            WHEN h[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form
    FROM texts
)
SELECT doc_id, n, form,
    CASE WHEN form <> 'plain' THEN length(head) END AS prefix_chars,
    CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
    sha256(CASE form
        WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
        ELSE whole END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM cut
"""
