"""DuckDB reference queries for the jobs whose results can be fully expressed in SQL."""

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

SUBSTRING_DEDUP = f"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS size
    FROM (SELECT doc_id, {_WORDS_SQL.format("text")} AS words FROM documents)
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
    FROM words
), repeats AS (
    SELECT *, place + 19 <= size
        AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeated
    FROM windows
), marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""

NGRAM_JACCARD_JOIN = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[start:start + 3], ' ')
        FOR start IN generate_series(1, greatest(len(words) - 3, least(len(words), 1)))
    ]) AS shingles
    FROM (SELECT doc_id, {_WORDS_SQL.format(_LOWERCASE_SQL)} AS words FROM documents)
), held AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS origin FROM sets
    UNION SELECT other, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, len(shingles) AS n_shingles, min(origin) AS component_id
FROM sets JOIN reached USING (doc_id) GROUP BY ALL"""

EXACT_TOP_K = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.vector, c.vector)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 100 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id, (row_number() OVER best)::INT AS rank, vec_id, score
FROM scored WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id) QUALIFY rank <= 10"""
