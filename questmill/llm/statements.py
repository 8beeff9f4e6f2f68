"""Reference DuckDB queries used to test the output of some of the jobs.

They read the tables as views and compare full word sequences, so they only suit small datasets.
"""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT_SQL = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"


def _crc32_sql(text_expr: str) -> str:
    """Build SQL for the bitwise CRC-32 of a string's bytes, using the reflected polynomial."""
    bits = f"[bin({text_expr})[xor(n, 7) + 1]::BIGINT FOR n IN range(8 * strlen({text_expr}))]"
    reducer = f"lambda crc, b: xor(crc >> 1, (xor(crc, b) & 1) * {0xEDB88320})"
    return f"xor(list_reduce([{0xFFFFFFFF}] || {bits}, {reducer}), {0xFFFFFFFF})"


def _leaf(text_expr: str) -> str:
    fields = f"[doc_id::VARCHAR, source, lang, n_chars::VARCHAR, {text_expr}]"
    return f"sha256(array_to_string([coalesce(strlen(f) || ':' || f, '-') FOR f IN {fields}], ''))"


REPEATED_PASSAGES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 11)) AS first,
        unnest([array_to_string(words[n:n + 12], ' ') FOR n IN range(1, len(words) - 11)]) AS phrase
    FROM split),
repeats AS (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)),
removed AS (SELECT DISTINCT doc_id, unnest(range(first, first + 13)) AS place FROM repeats),
numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM numbered ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS steps
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scored AS (
    SELECT query.vec_id AS query_id, other.vec_id,
        coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(query.steps, other.steps)]), 0) AS score
    FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 100 = 0)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score::BIGINT AS score
FROM scored QUALIFY rank <= 10
"""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL SELECT NULL, item_id, text FROM benchmark),
split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
sizes AS (SELECT DISTINCT least(len(words), 10) AS size FROM split WHERE doc_id IS NULL),
windows AS (
    SELECT doc_id, item_id, size, unnest(range(1, len(words) - size + 2)) AS first,
        unnest([array_to_string(words[n:n + size - 1], ' ')
                FOR n IN range(1, len(words) - size + 2)]) AS phrase
    FROM split JOIN sizes ON size > 0 AND (doc_id IS NOT NULL OR size = least(len(words), 10))),
hits AS (
    SELECT doc.doc_id, item.item_id::VARCHAR AS item,
        unnest(range(doc.first, doc.first + doc.size)) AS place
    FROM windows doc JOIN windows item USING (phrase)
    WHERE doc.doc_id IS NOT NULL AND item.doc_id IS NULL)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM split LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL GROUP BY doc_id
"""

SIMILAR_DOCUMENT_GROUPS = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents),
numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w) AS shingle
    FROM numbered WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 1 OR lead(word, 2) OVER w IS NOT NULL),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))),
reached AS (
    SELECT doc_id, doc_id AS one FROM sizes
    UNION SELECT doc_id, other FROM reached JOIN links USING (one))
SELECT doc_id, n_shingles, min(one) AS component_id, doc_id = component_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

IMPORTANCE_DRAW = rf"""
WITH texts AS (SELECT doc_id, text FROM documents UNION ALL SELECT NULL, text FROM benchmark),
words AS (
    SELECT doc_id, unnest(regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS word
    FROM texts),
buckets AS (SELECT word, {_crc32_sql("word")} % 10000 AS bucket FROM (SELECT DISTINCT word FROM words)),
features AS (SELECT doc_id, bucket FROM words JOIN buckets USING (word)),
counts AS (
    SELECT bucket, count(doc_id)::DOUBLE AS own, (count(*) - count(doc_id))::DOUBLE AS wanted
    FROM features GROUP BY bucket),
gains AS (
    SELECT bucket, floor(1000 * ln((wanted + 1) * (sum(own) OVER () + 10000)
        / ((own + 1) * (sum(wanted) OVER () + 10000))))::BIGINT AS gain
    FROM counts),
scored AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight,
        weight + floor(-1000 * ln(-ln(
            (('0x' || sha256('2024:' || doc_id)[:8])::BIGINT::DOUBLE + 0.5) / 4294967296
        )))::BIGINT AS score
    FROM documents LEFT JOIN (FROM features JOIN gains USING (bucket)) USING (doc_id)
    GROUP BY doc_id),
drawn AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank
    FROM scored WHERE n_features >= 20 QUALIFY rank <= (count(*) OVER ()) // 10)
SELECT doc_id, n_features, weight, score, rank FROM scored LEFT JOIN drawn USING (doc_id)
"""

_PARENT_DIGESTS_SQL = (
    "[sha256(array_to_string(nodes[n + 1:n + 8], '')) FOR n IN range(0, len(nodes), 8)]"
)

# Each Merkle proof step concatenates a node's siblings, with a space as the node's placeholder.
DOCUMENT_PROOFS = f"""
WITH RECURSIVE leaves AS (
    SELECT doc_id, {_leaf("text")} AS leaf,
        if({_crc32_sql("doc_id::VARCHAR")} % 3 = 0, {_leaf(_LOWERCASE_TEXT_SQL)}, NULL) AS tampered,
        dense_rank() OVER (ORDER BY lang NULLS FIRST) - 1 AS tree,
        row_number() OVER (PARTITION BY lang ORDER BY doc_id) - 1 AS place
    FROM documents),
levels AS (
    SELECT tree, 0 AS height, list(leaf ORDER BY place) AS nodes FROM leaves GROUP BY tree
    UNION ALL SELECT tree, height + 1, {_PARENT_DIGESTS_SQL} FROM levels WHERE len(nodes) > 1),
subroots AS (SELECT tree, nodes[1] AS subroot FROM levels WHERE len(nodes) = 1),
crown AS (
    SELECT 0 AS height, list(subroot ORDER BY tree) AS nodes FROM subroots
    UNION ALL SELECT height + 1, {_PARENT_DIGESTS_SQL} FROM crown WHERE len(nodes) > 1),
paths AS (
    SELECT doc_id, false AS in_crown, height, nodes, place >> (3 * height) AS node
    FROM leaves JOIN levels USING (tree) WHERE len(nodes) > 1
    UNION ALL SELECT doc_id, true, height, nodes, tree >> (3 * height)
    FROM leaves JOIN crown ON len(nodes) > 1),
proofs AS (
    SELECT doc_id, list(array_to_string(
        nodes[node - node % 8 + 1:node] || [' '] || nodes[node + 2:node - node % 8 + 8], ''
    ) ORDER BY in_crown, height) AS steps
    FROM paths GROUP BY doc_id)
SELECT doc_id, leaf, subroot, nodes[1] AS root,
    sha256(replace(coalesce(array_to_string(steps, ''), ''), ' ', '')) AS proof_sha256,
    list_reduce([coalesce(tampered, leaf)] || coalesce(steps, []),
        lambda node, step: sha256(replace(step, ' ', node))) AS folded_root,
    folded_root = root AS verified
FROM leaves JOIN subroots USING (tree) LEFT JOIN proofs USING (doc_id) JOIN crown ON len(nodes) = 1
"""
