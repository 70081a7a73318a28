WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), starts AS (
    SELECT lang, unnest(list_transform(words, lambda word, i: words[i : i + 4])) AS ahead
    FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces)
), sizes AS (
    SELECT lang, count(*) AS n FROM starts GROUP BY lang
), counts AS (
    SELECT lang, ahead[1 : size] AS words, count(*) AS a
    FROM (SELECT *, unnest(generate_series(1, len(ahead))) AS size FROM starts)
    GROUP BY ALL
    HAVING count(*) >= 100
), phrases AS (
    SELECT *, array_to_string(words, ' ') AS phrase FROM counts WHERE len(words) > 1
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k
    FROM phrases p
    WHERE NOT EXISTS (
        SELECT 1 FROM phrases longer
        WHERE longer.lang = p.lang AND longer.a >= p.a AND len(longer.words) > len(p.words)
          AND contains(' ' || longer.phrase || ' ', ' ' || p.phrase || ' '))
), scored AS (
    SELECT c.lang, c.phrase, c.a, head.a AS l, tail.a AS r, n,
           (1000 * c.a::HUGEINT * n // (head.a::HUGEINT * tail.a))::BIGINT AS score
    FROM cuts c
    JOIN sizes USING (lang)
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[1 : k]
    JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[k + 1 :]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored
QUALIFY rank <= 2000
