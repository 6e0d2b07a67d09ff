WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           string_split(body, chr(10)) AS lines,
           [line FOR line IN lines IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS worded_lines
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
phrases AS (
    SELECT doc_id, place,
           word || ' ' || lead(word, 1) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase
    FROM placed
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (
    SELECT doc_id, place FROM phrases QUALIFY count(phrase) OVER (PARTITION BY doc_id, phrase) > 1
),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS in_repeats
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS covered FROM repeated)
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(worded_lines) - len(list_distinct(worded_lines)) AS n_dup_lines,
       coalesce(in_repeats, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed
           AND 100 * n_symbols <= 15 * n_words
           AND word_chars BETWEEN 2 * n_words AND 12 * n_words
           AND 2 * n_dup_lines <= len(lines)
           AND 100 * len([w FOR w IN words IF NOT regexp_matches(w, '\pL')]) <= 30 * n_words
           AND 2 * len(regexp_extract_all(body, '\p{Lu}')) <= word_chars
           AND 100 * len(regexp_extract_all(body,
               '(?i)\b(asshole|bastard|bitch|clown|cretin|disgusting|dumbass|idiot|imbecile|jerk'
               || '|loser|moron|pathetic|scum|scumbag|stupid|trash|worthless)s?\b'))
               <= least(n_words, 100)
           AS kept
FROM split LEFT JOIN repeats USING (doc_id)
