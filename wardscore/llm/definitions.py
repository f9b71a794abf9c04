"""Reference implementations of selected corpus queries in DuckDB SQL, reading the input tables by name.

They compare text rather than hashes and share no code with the operators, which are tested against them.
"""

_ASCII_LOWER_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_COMPONENTS = rf"""
WITH RECURSIVE
worded AS (SELECT doc_id, regexp_extract_all({_ASCII_LOWER_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)), lambda place: array_to_string(words[place:place + 4], ' ')
    )) AS shingle
    FROM worded WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id),
common AS (
    SELECT one.doc_id AS one, other.doc_id AS other, count(*) AS n_common
    FROM shingles AS one JOIN shingles AS other USING (shingle) WHERE one.doc_id <> other.doc_id GROUP BY ALL
),
links AS (
    SELECT one, other FROM common JOIN sizes AS a ON a.doc_id = one JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * n_common >= 85 * (a.n_shingles + b.n_shingles - n_common)
),
reach (doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
),
referring AS (
    SELECT *,
        if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id), NULL) AS original
    FROM payloads
)
SELECT * EXCLUDE (original), if(original IS NULL, 'response', 'revisit') AS record_type, original AS refers_to
FROM referring
"""

_WORDS_SQL = (
    rf"regexp_extract_all({_ASCII_LOWER_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP = f"""
WITH
worded AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words FROM benchmark),
windows AS (
    SELECT item_id, unnest(list_transform(range(1, greatest(len(words) - 11, 2)), lambda i: words[i:i + 12])) AS wanted
    FROM items WHERE len(words) > 0
),
places AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM (SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM worded)
),
hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + len(wanted))) AS word
    FROM places JOIN windows ON ahead[1] = wanted[1] AND (len(wanted) = 1 OR ahead[2] = wanted[2])
    WHERE ahead[1:len(wanted)] = wanted
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
"""
