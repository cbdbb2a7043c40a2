WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS w
    FROM documents
), totals AS (
    SELECT lang, sum(len(w))::BIGINT AS n FROM pieces GROUP BY lang
), occurrences AS (
    SELECT lang, size, unnest([array_to_string(w[i:i + size - 1], ' ') FOR i IN range(1, len(w) - size + 2)]) AS phrase
    FROM (SELECT *, unnest(range(1, 6)) AS size FROM pieces)
), frequent AS MATERIALIZED (
    SELECT lang, size, phrase, string_split(phrase, ' ') AS w, count(*) AS f FROM occurrences GROUP BY ALL HAVING f >= 100
), cuts AS (
    SELECT c.lang, c.phrase, c.size, c.f AS a, first.f AS l, rest.f AS r, n,
           (1000::HUGEINT * c.f * n // (first.f::HUGEINT * rest.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, size)) AS k FROM frequent) c
    JOIN frequent first ON first.lang = c.lang AND first.w = c.w[:k]
    JOIN frequent rest ON rest.lang = c.lang AND rest.w = c.w[k + 1:]
    JOIN totals ON totals.lang = c.lang
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM cuts c
WHERE NOT EXISTS (
    FROM frequent longer
    WHERE longer.lang = c.lang AND longer.size > c.size AND longer.f >= c.a
      AND contains(' ' || longer.phrase || ' ', ' ' || c.phrase || ' ')
)
QUALIFY rank <= 2000
