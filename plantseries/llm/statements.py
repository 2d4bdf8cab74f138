"""DuckDB reference implementations of the corpus queries, where expressible in SQL. Tests compare against these."""

URL_VERDICTS = """
WITH rules(verdict, host, path) AS (VALUES
    ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
    ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
parts AS (
    SELECT page_id, url,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                  'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict, url
FROM parts p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

WORD_UNIGRAM_SCORES = r"""
WITH RECURSIVE checksums(doc_id, bits, crc) AS (
    SELECT doc_id, 0, 4294967295::BIGINT FROM documents
    UNION ALL
    SELECT doc_id, bits + 1,
        xor(crc >> 1, 3988292384 * (xor(crc, ascii((doc_id::VARCHAR)[bits // 8 + 1]) >> (bits % 8)) & 1))
    FROM checksums WHERE bits < 8 * length(doc_id::VARCHAR)),
tokens AS (
    SELECT doc_id, xor(crc, 4294967295) % 7 = 2 AS held_out,
        unnest(list_append(regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'), ' end')) AS token
    FROM documents JOIN checksums USING (doc_id) WHERE bits = 8 * length(doc_id::VARCHAR)),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, (SELECT n FROM totals) AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (SELECT n + v + 1 FROM totals))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""

REPETITION_COUNTS = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS run FROM placed),
repeats AS (SELECT doc_id, place FROM windows WHERE place >= 5 QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT inside) AS n
    FROM (SELECT doc_id, unnest(range(place - 4, place + 1)) AS inside FROM repeats) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

WORDS_LEFT_BY_REPEATS = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, md5(string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING)) AS run
    FROM placed),
judged AS (SELECT *, place >= 50 AND doc_id > min(doc_id) OVER (PARTITION BY run) AS ends_repeat FROM windows),
covered AS (
    SELECT *, bool_or(ends_repeat) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS is_removed
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

TURN_DIGESTS = """
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations),
joined AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS listed,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn, role, text) AS trained
    FROM turns GROUP BY conv_id)
SELECT conv_id, n_turns, sha256(listed) AS turns_sha256, length(trained) AS loss_chars, sha256(trained) AS loss_sha256
FROM joined
"""
