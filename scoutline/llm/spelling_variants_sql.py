"""DuckDB SQL version of the ``spelling_variants`` report, using single-character deletions to find neighbors."""

from string import ascii_lowercase, ascii_uppercase

SPELLING_VARIANT_REPORT = f"""
    WITH RECURSIVE occurrences AS (
        SELECT unnest(regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[a-zÀ-ÿ]+')) word
        FROM documents),
    words AS MATERIALIZED (
        SELECT word, count(*) AS n FROM occurrences WHERE length(word) >= 7 GROUP BY word HAVING n >= 2),
    deletions AS MATERIALIZED (
        SELECT word, place, left(word, place) || substr(word, place + 2) AS rest
        FROM (SELECT word, unnest(range(length(word))) AS place FROM words)),
    near AS (
        SELECT one.word, another.word AS other
        FROM deletions AS one JOIN deletions AS another USING (place, rest) WHERE one.word <> another.word
        UNION SELECT word, rest FROM deletions
        UNION SELECT rest, word FROM deletions),
    tallies AS (
        SELECT near.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS best, max(n) AS best_n
        FROM near JOIN words ON words.word = other GROUP BY near.word),
    forms AS MATERIALIZED (
        SELECT word, n, coalesce(n_near, 0) AS n_near,
               CASE WHEN best_n >= 10 * n THEN best END AS form, CASE WHEN best_n >= 10 * n THEN best_n END AS form_n
        FROM words LEFT JOIN tallies USING (word)),
    chains AS (
        SELECT word, word AS root, form AS onward FROM forms
        UNION ALL SELECT chains.word, onward, form FROM chains JOIN forms ON forms.word = onward)
    SELECT word, form, root, n, n_near, form_n FROM forms JOIN chains USING (word) WHERE onward IS NULL"""
