"""DuckDB SQL implementation of the ``repeated_passages`` report, which counts occurrences of every 35-word window."""

REPEATED_PASSAGE_REPORT = r"""
    WITH texts AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
    words AS (
        SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
    windows AS (
        SELECT doc_id, place,
               sha256(string_agg(word, ' ') OVER (
                   PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)) AS passage
        FROM words QUALIFY place + 34 <= n_words),
    repeats AS (
        SELECT doc_id, place, true AS starts_repeat FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1),
    judged AS (
        SELECT doc_id, place, word,
               count(starts_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) > 0 AS is_removed
        FROM words LEFT JOIN repeats USING (doc_id, place))
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
    FROM documents LEFT JOIN judged USING (doc_id)
    GROUP BY doc_id"""
