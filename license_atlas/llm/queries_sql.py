"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

import string

_TEXT = "coalesce(text, '')"
_LOWERCASE_TEXT = (
    f"translate({_TEXT}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

EXACT_GROUPS = f"""
SELECT doc_id,
       max(doc_id) OVER equal AS keep_id,
       count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept,
       sha256(normalized) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT} AS normalized FROM documents)
WINDOW equal AS (PARTITION BY normalized)
"""

REPEATED_PASSAGES = f"""
WITH split AS (SELECT doc_id, regexp_extract_all({_TEXT}, {_WORD_PATTERN}) AS words FROM documents),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM split),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS passage
    FROM placed),
judged AS (
    SELECT doc_id, word, place,
           place + 34 <= n_words AND count(*) OVER (PARTITION BY passage) > 1 AS starts_repeat
    FROM windows),
covered AS (
    SELECT *, bool_or(starts_repeat) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 34 PRECEDING AND CURRENT ROW) AS removed
    FROM judged)
SELECT doc_id,
       count(word) AS n_words,
       count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

# Returns every column of `language_model_scores` except the model's `score`.
UNIGRAM_SCORES = f"""
WITH split AS (
    SELECT doc_id,
           list_append(regexp_extract_all({_LOWERCASE_TEXT}, {_WORD_PATTERN}), '') AS tokens,
           -- CRC-32 of the id's digits, one bit at a time.
           xor(4294967295, list_reduce(
               flatten([[ascii(c)::BIGINT >> b & 1 FOR b IN range(8)]
                        FOR c IN split(doc_id::VARCHAR, '')]),
               lambda crc, b: xor(crc >> 1, 3988292384 * xor(crc & 1, b)),
               4294967295)) % 5 = 1 AS held_out
    FROM documents),
uses AS (SELECT doc_id, held_out, unnest(tokens) AS token FROM split),
counts AS (SELECT token, count(*) AS c FROM uses WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
       (SELECT coalesce(sum(c), 0)::BIGINT FROM counts) AS train_tokens,
       sum(log10(coalesce(c, 0) + 0.5))
           - count(*) * (SELECT log10(coalesce(sum(c + 0.5), 0) + 0.5) FROM counts) AS base_score
FROM uses LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""

# Two words are neighbors if they differ at one position, or deleting a letter from one gives the other.
SPELLING_GROUPS = f"""
WITH RECURSIVE words AS (
    SELECT word, count(*) AS n
    FROM (SELECT unnest(regexp_extract_all({_LOWERCASE_TEXT}, '[a-zÀ-ÿ]+')) AS word FROM documents)
    WHERE length(word) >= 6 GROUP BY word HAVING n >= 5),
shortened AS (
    SELECT word, place, left(word, place - 1) || substr(word, place + 1) AS rest
    FROM (SELECT word, unnest(range(1, length(word) + 1)) AS place FROM words)),
near AS (
    SELECT a.word, b.word AS other FROM shortened a JOIN shortened b USING (place, rest)
    WHERE a.word != b.word
    UNION SELECT word, rest FROM shortened
    UNION SELECT rest, word FROM shortened),
neighbors AS (
    SELECT near.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS best,
           max(n) AS best_n
    FROM near JOIN words ON other = words.word GROUP BY ALL),
formed AS (
    SELECT word, if(best_n >= 5 * n, best, NULL) AS form, n, coalesce(n_near, 0) AS n_near,
           if(best_n >= 5 * n, best_n, NULL) AS form_n
    FROM words LEFT JOIN neighbors USING (word)),
rooted AS (
    SELECT word, word AS root FROM formed WHERE form IS NULL
    UNION ALL SELECT formed.word, root FROM formed JOIN rooted ON form = rooted.word)
SELECT word, form, root, n, n_near, form_n FROM formed JOIN rooted USING (word)
"""
