"""What the queries with an exact result compute, as plain DuckDB SQL. The tests compare the queries with these."""

_LOWER_CASE = "translate(coalesce({}, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWER_CASE.format("text")}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[start:start + 4], ' ') AS shingle
    FROM split, unnest(generate_series(1, greatest(len(words) - 4, least(len(words), 1)))) AS starts(start)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n_shared
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n_shared >= 75 * (a.n_shingles + b.n_shingles - n_shared)
), reached AS (
    SELECT doc_id, doc_id AS member FROM split
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = member
)
SELECT doc_id, n_shingles, min(member) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

_UNPUNCTUATED_WORDS = rf"regexp_extract_all({_LOWER_CASE.format('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP_SQL = f"""
WITH split AS (
    SELECT doc_id, {_UNPUNCTUATED_WORDS} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, {_UNPUNCTUATED_WORDS} AS words, least(len(words), 10) AS width FROM benchmark
), patterns AS (
    SELECT item_id, array_to_string(words[start:start + width - 1], ' ') AS pattern
    FROM items, unnest(generate_series(1, len(words) - width + 1)) AS starts(start)
    WHERE width > 0
), windows AS (
    SELECT doc_id, start, width, array_to_string(words[start:start + width - 1], ' ') AS pattern
    FROM split, (SELECT DISTINCT width FROM items), unnest(generate_series(1, len(words) - width + 1)) AS starts(start)
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS word FROM windows JOIN patterns USING (pattern)
), found AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids FROM hits GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, item_ids IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (doc_id)
"""

REPEATED_SUBSTRINGS_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), repeats AS (
    SELECT doc_id, start
    FROM split, unnest(generate_series(1, len(words) - 34)) AS starts(start)
    QUALIFY count(*) OVER (PARTITION BY array_to_string(words[start:start + 34], ' ')) > 1
), removed AS (
    SELECT doc_id, unnest(range(start, start + 35)) AS place FROM repeats
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

REPEATED_LINES_SQL = rf"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, regexp_replace({_LOWER_CASE.format("line")}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS is_dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT is_dropped), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""
