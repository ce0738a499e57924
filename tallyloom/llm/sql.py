"""Reference implementations of the corpus queries in DuckDB SQL. The tests compare each query with its reference."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_PLAIN_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

EXACT_GROUPS = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS squeezed
    FROM documents
)
SELECT doc_id, first(doc_id) OVER best AS keep_id, count(*) OVER (PARTITION BY squeezed) AS group_size,
    row_number() OVER best = 1 AS kept, sha256(squeezed) AS text_sha256
FROM normalised
WINDOW best AS (PARTITION BY squeezed ORDER BY size DESC, doc_id)
"""

WARC_CAPTURES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), originals AS (
    SELECT *,
        if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id), NULL) AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM originals
"""

REPEATED_SPANS = f"""
WITH words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place, len(list) AS size
    FROM (SELECT doc_id, {_WORDS} AS list FROM documents)
), windows AS (
    SELECT *, md5(string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)) AS passage
    FROM words
), starts AS (
    SELECT *, place + 34 <= size AND count(*) OVER (PARTITION BY passage) > 1 AS repeats FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM starts
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

CONTAMINATION = f"""
WITH words AS (
    SELECT doc_id, {_PLAIN_WORDS} AS list FROM documents
), wanted AS (
    SELECT item_id, least(len(list), 10) AS size, list[place:place + 9] AS passage
    FROM (SELECT item_id, {_PLAIN_WORDS} AS list FROM benchmark),
        unnest(generate_series(1, greatest(len(list) - 9, 1))) AS places(place)
    WHERE len(list) > 0
), windows AS (
    SELECT doc_id, unnest(generate_series(1, len(list) - size + 1)) AS place,
        unnest([list[place:place + size - 1] FOR place IN generate_series(1, len(list) - size + 1)]) AS passage
    FROM words, (SELECT DISTINCT size FROM wanted)
), hits AS (
    SELECT doc_id, len(list_distinct(flatten(list(range(place, place + size))))) AS n_hit,
        list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM windows JOIN wanted USING (passage)
    GROUP BY doc_id
)
SELECT doc_id, len(list) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM words LEFT JOIN hits USING (doc_id)
"""
