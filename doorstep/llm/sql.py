"""Reference implementations of selected corpus queries in DuckDB SQL."""

EXACT_COPIES = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

REPEATED_PASSAGES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS run
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), repeats AS (
    SELECT doc_id, word, place, count(run) OVER (PARTITION BY run) > 1 AS repeated FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM repeats
)
SELECT doc_id,
       count(word) AS n_words,
       count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), orders(filter_order) AS (
    SELECT letter FROM letters
    UNION ALL
    SELECT filter_order || letter FROM orders JOIN letters ON NOT contains(filter_order, letter)
), texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT doc_id, part, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(whole, '[A-Z]')) > 2 * length(whole), 'C', ''),
        if(regexp_matches(whole, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY whole), 'E', '')) AS fails
    FROM texts
), kinds AS (
    SELECT part, fails, count(*) AS n,
           count(*) FILTER (quality = 1) AS good, count(*) FILTER (toxic = 1) AS toxic
    FROM judged LEFT JOIN labels USING (doc_id)
    GROUP BY part, fails
), fates AS (
    SELECT *, filter_order[step] AS letter, contains(fails, filter_order[step]) AS failing,
           translate(fails, left(filter_order, step - 1), '') = fails AS reached
    FROM kinds, orders, range(1, 6) AS steps(step)
    WHERE length(filter_order) = 5
), counts AS (
    SELECT part, filter_order, step::INTEGER AS step, letter,
           sum(if(reached AND NOT failing, n, 0))::BIGINT AS kept,
           sum(if(reached AND failing, n, 0))::BIGINT AS removed,
           sum(if(NOT reached AND failing, n, 0))::BIGINT AS redundant,
           sum(if(fails = letter, n, 0))::BIGINT AS unique_fails,
           sum(if(reached AND failing, good, 0))::BIGINT AS good_lost,
           sum(if(reached AND failing, toxic, 0))::BIGINT AS toxic_lost
    FROM fates
    GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM counts
"""
