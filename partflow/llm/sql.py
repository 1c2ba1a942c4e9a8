"""Naive DuckDB SQL reference implementations of some corpus queries, used to verify them in tests."""

EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[ \t-\r]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    row_number() OVER (same ORDER BY doc_id) = 1 AS kept, sha256(text) AS text_sha256
FROM normalised WINDOW same AS (PARTITION BY text)
"""

_ASCII_LOWER_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_LOWER_TEXT_SQL = _ASCII_LOWER_SQL.format("coalesce(text, '')")
_WORDS_SQL = (
    rf"regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_LEAKS_SQL = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_WORDS_SQL} AS words FROM documents
), windows AS (
    SELECT item_id, size, array_to_string(words[start : start + size - 1], ' ') AS passage
    FROM (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS size FROM benchmark),
        unnest(range(1, len(words) - size + 2)) AS starts(start)
    WHERE size > 0
), passages AS (
    SELECT row_no, start, array_to_string(words[start : start + size - 1], ' ') AS passage
    FROM docs, (SELECT DISTINCT size FROM windows),
        unnest(range(1, len(words) - size + 2)) AS starts(start)
), hits AS (
    SELECT row_no, count(DISTINCT place) AS n_hit,
        list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM passages JOIN windows USING (passage), unnest(range(start, start + size)) AS hit(place)
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (row_no)
"""

UNIGRAM_SCORES_SQL = rf"""
WITH tokens AS (
    SELECT doc_id, is_training,
        unnest(list_append(regexp_extract_all({_LOWER_TEXT_SQL}, '[^ \t-\r]+'), '')) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE is_training GROUP BY token
), totals AS (
    SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS types FROM counts
)
SELECT doc_id, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
    sum(log10((coalesce(seen, 0) + 0.5) / (train_tokens + 0.5 * (types + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, train_tokens
"""
