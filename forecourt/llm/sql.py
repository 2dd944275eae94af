"""DuckDB reference implementations of the corpus queries that can be expressed in SQL.

Each constant is named after its query, in uppercase. All assume that ids are unique and non-null.
"""

from string import ascii_lowercase, ascii_uppercase

_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_NON_SPACE = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

NEAR_DUPLICATES = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, {_NON_SPACE}) AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ')
                   FOR i IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM split LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), common AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS shared
    FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b, shared = one.size AND shared = other.size AS is_equal
    FROM common JOIN sizes one ON a = one.doc_id JOIN sizes other ON b = other.doc_id
    WHERE 100 * shared >= 75 * (one.size + other.size - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM split
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id,
       coalesce((SELECT min(b) FROM links WHERE a = doc_id AND is_equal), doc_id) AS class_id
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, size
"""

BENCHMARK_CONTAMINATION = f"""
WITH items AS (
    SELECT item_id, regexp_extract_all({_LOWERED}, {_ALPHANUMERIC}) AS words FROM benchmark
), patterns AS (
    SELECT CAST(item_id AS varchar) AS item, least(len(words), 10) AS width,
           unnest([array_to_string(words[i:i + 9], ' ')
                   FOR i IN generate_series(1, greatest(len(words) - 9, 1))]) AS phrase
    FROM items WHERE len(words) > 0
), split AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, {_ALPHANUMERIC}) AS words FROM documents
), phrases AS (
    SELECT doc_id, width, unnest(generate_series(1, len(words) - width + 1)) AS place,
           unnest([array_to_string(words[i:i + width - 1], ' ')
                   FOR i IN generate_series(1, len(words) - width + 1)]) AS phrase
    FROM split JOIN (SELECT DISTINCT width FROM patterns) ON width <= len(words)
), hits AS (
    SELECT doc_id, item, unnest(range(place, place + width)) AS word
    FROM phrases JOIN patterns USING (width, phrase)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM split) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

REPEATED_WORDS = f"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_NON_SPACE}) AS words FROM documents
), phrases AS (
    SELECT doc_id, unnest(generate_series(1, len(words) - 34)) AS first,
           unnest([array_to_string(words[i:i + 34], ' ')
                   FOR i IN generate_series(1, len(words) - 34)]) AS phrase
    FROM split
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(first, first + 35)) AS place
    FROM (SELECT * FROM phrases QUALIFY count(*) OVER (PARTITION BY phrase) > 1)
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * CAST(x AS double)) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT asked.vec_id AS query_id, offered.vec_id,
           CAST(list_dot_product(asked.vector, offered.vector) AS bigint) AS score
    FROM vectors asked JOIN vectors offered ON asked.vec_id != offered.vec_id
    WHERE asked.vec_id % 20 = 0
)
SELECT query_id,
       CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS int) AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 20
"""
