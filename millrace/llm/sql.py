"""DuckDB reference queries used to verify results in tests."""

TEXTS_WITHOUT_BOILERPLATE = """
WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
    )
),
spread AS (
    SELECT bare, bare <> '' AND count(*) >= 5 AS is_shared
    FROM (SELECT DISTINCT bare, source FROM lines) GROUP BY bare
),
cleaned AS (
    SELECT doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_shared), '') AS text,
        count(*) FILTER (is_shared) AS n_removed
    FROM lines JOIN spread USING (bare) GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH items AS (
    SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words, least(len(words), 13) AS width FROM benchmark
),
grams AS (
    SELECT DISTINCT item_id, width,
        unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS gram
    FROM items WHERE width > 0
),
texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
ahead AS (
    SELECT doc_id, place, list(word) OVER onward AS run
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS place
    FROM (SELECT doc_id, place, width, run[1:width] AS gram FROM ahead, (SELECT DISTINCT width FROM grams))
    JOIN grams USING (width, gram)
),
found AS (
    SELECT doc_id, count(DISTINCT place) AS hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN found USING (doc_id)
"""
