WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(regexp_split_to_array(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
), counts AS MATERIALIZED (
    SELECT lang, phrase, count(*) AS f
    FROM (
        SELECT lang, unnest([words[start:start + size - 1] FOR start IN range(1, len(words) - size + 2)]) AS phrase
        FROM pieces, range(1, 5) AS sizes(size)
    )
    GROUP BY ALL HAVING f >= 30
), cuts AS (
    SELECT whole.lang, whole.phrase, whole.f AS a, head.f AS l, rest.f AS r,
           (2000000 * whole.f::HUGEINT // (head.f::HUGEINT + rest.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(phrase))) AS cut FROM counts) AS whole
    JOIN counts AS head ON head.lang = whole.lang AND head.phrase = whole.phrase[:cut]
    JOIN counts AS rest ON rest.lang = whole.lang AND rest.phrase = whole.phrase[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.phrase ORDER BY score, cut) = 1
), held AS (
    SELECT lang, phrase[start:start + size - 1] AS phrase, max(f) AS longer
    FROM counts, range(1, 4) AS starts(start), range(2, 4) AS sizes(size)
    WHERE size < len(counts.phrase) AND start + size - 1 <= len(counts.phrase)
    GROUP BY 1, 2
), surviving AS (
    SELECT lang, array_to_string(phrase, ' ') AS phrase, a, l, r, score
    FROM cuts LEFT JOIN held USING (lang, phrase)
    WHERE 100 * coalesce(longer, 0)::HUGEINT < 80 * a::HUGEINT
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM surviving JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
