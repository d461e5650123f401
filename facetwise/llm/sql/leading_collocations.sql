WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )), '[^\x20\x09]+') AS words
    FROM documents
), counts AS (
    SELECT lang, array_to_string(words[start:start + size - 1], ' ') AS phrase, size, count(*) AS f
    FROM (SELECT lang, words, unnest(range(1, len(words) + 1)) AS start FROM pieces), range(1, 4) AS sizes (size)
    WHERE start + size - 1 <= len(words)
    GROUP BY ALL
), candidates AS (
    SELECT lang, phrase, size, f AS a, string_split(phrase, ' ') AS words FROM counts WHERE size > 1 AND f >= 10
), cuts AS (
    SELECT lang, phrase, a, k, array_to_string(words[:k], ' ') AS first, array_to_string(words[k + 1:], ' ') AS rest
    FROM (SELECT *, unnest(range(1, size)) AS k FROM candidates)
), weakest AS (
    SELECT cuts.lang, cuts.phrase, a, l.f AS l, r.f AS r, (1000000::HUGEINT * a * a // (l.f::HUGEINT * r.f))::BIGINT AS score
    FROM cuts
    JOIN counts l ON l.lang = cuts.lang AND l.phrase = first
    JOIN counts r ON r.lang = cuts.lang AND r.phrase = rest
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
), inner_pairs AS (
    SELECT lang, array_to_string(unnest([words[1:2], words[2:3]]), ' ') AS phrase, a FROM candidates WHERE size = 3
), totals AS (
    SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY lang
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM weakest JOIN totals USING (lang)
WHERE NOT EXISTS (
    SELECT 1 FROM inner_pairs longer
    WHERE longer.lang = weakest.lang AND longer.phrase = weakest.phrase AND 100 * longer.a >= 50 * weakest.a
)
QUALIFY rank <= 2000
