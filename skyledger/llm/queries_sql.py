"""DuckDB reference SQL for the `queries` columns that can be expressed in SQL. Tests compare the results."""

_WORDS_SQL = r"""regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_HITS = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_WORDS_SQL} AS words, least(len(words), 10) AS size FROM benchmark),
item_windows AS (
    SELECT item, size, unnest([words[i + 1 : i + size] FOR i IN range(len(words) - size + 1)]) AS run
    FROM items WHERE size > 0),
doc_windows AS (
    SELECT doc_id, unnest(range(len(words) - size + 1)) AS start,
        unnest([words[i + 1 : i + size] FOR i IN range(len(words) - size + 1)]) AS run
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM item_windows)) AS size FROM docs)),
hits AS (
    SELECT doc_id, item, unnest(range(start, start + size)) AS place
    FROM doc_windows JOIN item_windows USING (run))
SELECT doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""

URL_RULE_MATCHES = """
WITH rules(rule_host, rule_path) AS (VALUES
    ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'), ('net', '/es/'), ('net', '/fr/')),
parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
GROUP BY ALL"""
