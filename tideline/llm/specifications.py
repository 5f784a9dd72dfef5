"""Brute-force DuckDB reference queries that define the expected output of some corpus jobs."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_NON_SPACE_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"


def _tokenize_sql(table: str, id_column: str, text_expr: str, pattern: str) -> str:
    """Build a query with one row per word: ``id``, 1-based ``place``, ``word`` and ``n_words``.

    ``n_words`` is the word count of the whole text.
    """
    return f"""
    SELECT id, generate_subscripts(words, 1) AS place, unnest(words) AS word, len(words) AS n_words
    FROM (SELECT {id_column} AS id, regexp_extract_all({text_expr}, {pattern}) AS words FROM {table})
    """


def _word_window_sql(size: int) -> str:
    """Build an expression for the list of up to ``size`` words starting at each word."""
    lead_exprs = (
        f"lead(word, {n}) OVER (PARTITION BY id ORDER BY place)" for n in range(size)
    )
    return f"[{', '.join(lead_exprs)}][:n_words - place + 1]"


NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE words AS ({_tokenize_sql("documents", "doc_id", _LOWERCASE_TEXT_SQL, _NON_SPACE_PATTERN)}
), members AS MATERIALIZED (
    SELECT DISTINCT id, array_to_string({_word_window_sql(5)}, ' ') AS shingle
    FROM words
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT id, count(*) AS size FROM members GROUP BY id
), shared AS MATERIALIZED (
    SELECT a.id AS one, b.id AS other, count(*) AS n
    FROM members a JOIN members b USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other
    FROM shared JOIN sizes a ON a.id = one JOIN sizes b ON b.id = other
    WHERE 100 * n >= 75 * (a.size + b.size - n)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(reached) AS component_id
FROM reach LEFT JOIN sizes ON id = doc_id
GROUP BY ALL
"""

REPEATED_PASSAGES = f"""
WITH words AS ({_tokenize_sql("documents", "doc_id", "text", _NON_SPACE_PATTERN)}
), windows AS (
    SELECT id, place, array_to_string({_word_window_sql(20)}, ' ') AS passage
    FROM words
    QUALIFY place <= n_words - 19
), repeats AS (
    SELECT id, place FROM windows
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY id, place) > 1
), removed AS (
    SELECT DISTINCT id, unnest(range(place, place + 20)) AS place, true AS gone FROM repeats
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (gone IS NULL), '')) AS kept_sha256
FROM words LEFT JOIN removed USING (id, place) RIGHT JOIN documents ON id = doc_id
GROUP BY doc_id
"""

BENCHMARK_CONTAMINATION = f"""
WITH words AS ({_tokenize_sql("documents", "doc_id", _LOWERCASE_TEXT_SQL, _ALPHANUMERIC_PATTERN)}
), items AS MATERIALIZED (
    SELECT row_number() OVER () AS id, CAST(item_id AS VARCHAR) AS item, text FROM benchmark
), item_words AS ({_tokenize_sql("items", "id", _LOWERCASE_TEXT_SQL, _ALPHANUMERIC_PATTERN)}
), item_windows AS (
    SELECT item, least(n_words, 10) AS size, array_to_string({_word_window_sql(10)}, ' ') AS passage
    FROM item_words JOIN items USING (id)
    QUALIFY place <= greatest(n_words - 9, 1)
), windows AS (
    SELECT id, place, size, array_to_string(onward[:size], ' ') AS passage
    FROM (SELECT *, {_word_window_sql(10)} AS onward FROM words), (SELECT DISTINCT size FROM item_windows)
), hits AS (
    SELECT id, item, unnest(range(place, place + size)) AS place
    FROM windows JOIN item_windows USING (size, passage)
)
SELECT
    doc_id,
    (SELECT count(*) FROM words WHERE words.id = doc_id) AS n_words,
    count(DISTINCT place) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM documents LEFT JOIN hits ON id = doc_id
GROUP BY doc_id
"""

# DuckDB has no CRC-32 function, so this query also reads a folds(doc_id, held_out) table.
UNIGRAM_BASELINE = f"""
WITH tokens AS (
    SELECT doc_id, held_out,
        unnest(list_append(regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_NON_SPACE_PATTERN}), ' end')) AS token
    FROM documents JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT CAST(sum(c) AS BIGINT) AS n, count(*) AS v FROM counts
)
SELECT
    doc_id,
    count(*) AS n_tokens,
    count(c) AS n_known,
    n AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.1e0) / (n + 0.1e0 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, n
"""
