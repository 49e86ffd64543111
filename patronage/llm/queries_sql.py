"""Brute-force DuckDB reference queries for the corpus reports that SQL can fully express."""

_LOWER_TEXT = """translate(coalesce(text, ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WHITESPACE_DELIMITED_WORDS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+')"

BENCHMARK_CONTAMINATION = f"""
WITH items AS (SELECT item_id::VARCHAR AS item, {_ALPHANUMERIC_WORDS} AS words FROM benchmark),
docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
windows AS (
    SELECT item, least(13, len(words)) AS size,
        unnest([array_to_string(words[i:i + 12], ' ')
                FOR i IN range(1, greatest(len(words) - 11, 2))]) AS passage
    FROM items WHERE len(words) > 0
), stretches AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS first,
        unnest([array_to_string(words[i:i + size - 1], ' ')
                FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM docs, (SELECT DISTINCT size FROM windows)
), hit_words AS (
    SELECT doc_id, item, unnest(range(first, first + size)) AS place
    FROM stretches JOIN windows USING (size, passage)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE docs AS (SELECT doc_id, {_WHITESPACE_DELIMITED_WORDS} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 2], ' ')
                FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM docs WHERE len(words) > 0
), sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.size + b.size - common)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM docs
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(reached) AS component_id,
    doc_id = min(reached) AS kept
FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""
