"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND c.vec_id != q.vec_id
)
QUALIFY rank <= 5
"""

QUALITY_VERDICTS = r"""
WITH docs AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^ \t-\r]+') AS words FROM documents
),
twins AS (
    SELECT doc_id, start
    FROM (SELECT doc_id, unnest(list_transform(range(1, len(words) - 3), lambda i: words[i:i + 4])) AS run,
                 unnest(range(1, len(words) - 3)) AS start FROM docs)
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
),
repeats AS (SELECT doc_id, count(DISTINCT start + step) AS repeated FROM twins, range(5) steps(step) GROUP BY 1),
lines AS (
    SELECT *, regexp_replace(lower(array_to_string(words, ' ')), '[0-9]+', '0', 'g') AS normal
    FROM (SELECT *, regexp_extract_all(line, '[^ \t-\r]+') AS words
          FROM (SELECT doc_id, source, md5(body) AS copy, unnest(string_split(body, chr(10))) AS line FROM docs))
),
counted AS (
    SELECT *, count(DISTINCT copy) OVER (PARTITION BY source, normal)
              > greatest(4, 0.002 * count(DISTINCT copy) OVER (PARTITION BY source)) AS frequent
    FROM lines
),
by_lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS doubled, sum(len(words)) FILTER (frequent) AS lost_words,
           count(*) FILTER (frequent) AS lost_lines
    FROM counted WHERE len(words) > 0 GROUP BY 1
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[ \t-\r]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, coalesce(doubled, 0) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words, coalesce(lost_words, 0)::BIGINT AS removed_words,
       coalesce(lost_lines, 0) AS removed_lines, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT base_failed AND n_words - removed_words >= greatest(10, 0.2 * n_words) AS kept
FROM docs LEFT JOIN repeats USING (doc_id) LEFT JOIN by_lines USING (doc_id)
"""

TURN_DIGESTS = """
WITH gathered AS (
    SELECT conv_id, count(*) AS n_turns, string_agg(concat(role, chr(10), text, chr(10)), '' ORDER BY turn) AS turns,
           coalesce(string_agg(text, '' ORDER BY turn) FILTER (role = 'assistant'), '') AS trained
    FROM conversations GROUP BY 1
)
SELECT conv_id, n_turns, sha256(turns) AS turns_sha256, length(trained) AS loss_chars, sha256(trained) AS loss_sha256
FROM gathered
"""

_TERMS_SQL = r"""unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[0-9a-z[:^ascii:]]+'))"""

BENCHMARK_MATCHES = f"""
WITH counts AS (SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERMS_SQL} AS term FROM documents) GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf) AS length FROM counts GROUP BY 1),
damped AS (SELECT doc_id, 8 * (10 + 90 * length * count(*) OVER () // sum(length) OVER ()) AS damping FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM counts GROUP BY 1
),
scores AS (
    SELECT item_id, doc_id, sum(weight * (1000000000 * tf // (1000 * tf + damping)))::BIGINT AS score
    FROM (SELECT DISTINCT item_id, {_TERMS_SQL} AS term FROM benchmark)
    JOIN weights USING (term) JOIN counts USING (term) JOIN damped USING (doc_id) GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""

PASSAGE_REMOVALS = r"""
WITH docs AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^ \t-\r]+') AS words FROM documents),
words AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM docs),
windows AS (
    SELECT *, IF(count(*) OVER ahead = 50, string_agg(word, ' ') OVER ahead, NULL) AS run FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
),
judged AS (SELECT *, run IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY run) AS repeated FROM windows),
covered AS (
    SELECT doc_id, place, word, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM docs LEFT JOIN covered USING (doc_id) GROUP BY 1
"""
