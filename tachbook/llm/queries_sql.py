"""The one corpus job whose whole result plain DuckDB SQL can state, over the views ``documents`` and ``labels``.

It learns insults from all labels, and so holds while those fit into the job's sample.
"""

from string import ascii_lowercase, ascii_uppercase

from tachbook.llm.quality import (
    INSULTS,
    MIN_LIFT,
    MIN_TOXIC_TEXTS,
    MAX_INSULT_BYTES,
    MAX_CLEAN_TEXTS,
)

QUALITY_VERDICTS = rf"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
placed AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM parts),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS three
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)),
repeats AS (
    SELECT doc_id, count(DISTINCT place) AS repeated
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM windows
          WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1)
    GROUP BY doc_id),
bare AS (
    SELECT doc_id,
           translate(regexp_replace(word, '[[:punct:]]', '', 'g'), '{ascii_uppercase}', '{ascii_lowercase}') AS word
    FROM placed),
labelled AS (SELECT min(doc_id) AS doc_id, min(toxic) AS toxic FROM parts JOIN labels USING (doc_id) GROUP BY body),
uses AS (SELECT * FROM bare JOIN labelled USING (doc_id) WHERE word <> ''),
learnt AS (
    SELECT word FROM uses WHERE strlen(word) <= {MAX_INSULT_BYTES} GROUP BY word
    HAVING count(DISTINCT doc_id) FILTER (toxic = 1) >= {MIN_TOXIC_TEXTS}
       AND count(DISTINCT doc_id) FILTER (toxic = 0) <= {MAX_CLEAN_TEXTS}
       AND count_if(toxic = 1) * (SELECT count_if(toxic = 0) + 1 FROM uses)
           > (count_if(toxic = 0) + 1) * {MIN_LIFT} * (SELECT count_if(toxic = 1) FROM uses)),
insults AS (
    SELECT doc_id, count(*) AS insulting FROM bare
    WHERE list_contains({sorted(map(bytes.decode, INSULTS))}, word) OR word IN (FROM learnt)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(array_to_string(words, '')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - list_unique(lines)::BIGINT AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT (base_failed OR 2 * n_dup_lines > len(lines) OR 20 * n_symbols > word_chars
            OR word_chars NOT BETWEEN 2 * n_words AND 20 * n_words
            OR len(regexp_extract_all(body, '[A-Z]')) > greatest(len(regexp_extract_all(body, '[a-z]')), word_chars / 4)
            OR 2 * len(regexp_extract_all(body, '[0-9[:punct:]]')) > word_chars
            OR coalesce(insulting, 0) >= greatest(2, n_words / 100)) AS kept
FROM parts LEFT JOIN repeats USING (doc_id) LEFT JOIN insults USING (doc_id)"""
