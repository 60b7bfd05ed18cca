"""DuckDB reference implementations, for tests, of the corpus queries expressible in plain SQL."""

EXACT_DUPLICATE_GROUPS = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS characters,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bytes
    FROM documents
)
SELECT doc_id, first(doc_id) OVER (PARTITION BY bytes ORDER BY characters DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY bytes) AS group_size, doc_id = keep_id AS kept,
       sha256(bytes) AS text_sha256
FROM normalised
"""

REPEATED_PASSAGES = r"""
WITH lists AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS list
    FROM documents
),
words AS (
    SELECT doc_id, len(list) AS n_words, unnest(list) AS word, unnest(range(len(list))) AS place
    FROM lists
),
windows AS (
    SELECT *, md5_number(string_agg(word, ' ') OVER (
               PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
           )) AS passage
    FROM words
),
judged AS (
    SELECT *, place + 50 <= n_words AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats
    FROM windows
),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

# The verdict is null when no rule matches, since the tree model classifies those URLs.
URL_RULE_VERDICTS = r"""
WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
),
parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['h', 'p']) AS found,
           translate(found['h'], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS host,
           found['p'] AS path
    FROM pages
)
SELECT DISTINCT ON (page_id) page_id, host, path, rule_host || rule_path AS rule, verdict
FROM parts LEFT JOIN rules
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
ORDER BY length(rule_host || rule_path) DESC
"""
