"""DuckDB reference SQL for a query in :mod:`tallymap.llm.queries`, used to verify it in tests."""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP_SQL = f"""
    WITH items AS (SELECT item_id, {_WORDS_SQL} AS words FROM benchmark),
    texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
    windows AS (
        SELECT item_id, least(len(words), 13) AS width, unnest([
            array_to_string(words[i:i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))
        ]) AS passage
        FROM items WHERE len(words) > 0
    ),
    stretches AS (
        SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS start, unnest([
            array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)
        ]) AS passage
        FROM texts, (SELECT DISTINCT width FROM windows)
    ),
    hits AS (
        SELECT doc_id, count(DISTINCT place) AS n, list(DISTINCT item_id::varchar) AS item_ids
        FROM (
            SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
            FROM stretches JOIN windows USING (width, passage)
        )
        GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit,
           coalesce(len(item_ids), 0) AS n_items,
           sha256(coalesce(array_to_string(list_sort(item_ids), ','), '')) AS items_sha256,
           n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM texts LEFT JOIN hits USING (doc_id)
"""
