WITH texts AS (
    SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
), uses AS (
    SELECT id, lang, source, unnest(terms) AS term FROM texts
), common AS (
    SELECT lang, term FROM uses GROUP BY lang, term HAVING count(DISTINCT id) >= 30
), counts AS (
    SELECT lang, source, term, count(*) AS n FROM uses SEMI JOIN common USING (lang, term) GROUP BY lang, source, term
), grid AS (
    SELECT lang, source, term, coalesce(n, 0)::HUGEINT AS n
    FROM (SELECT DISTINCT lang, source FROM texts) JOIN common USING (lang) LEFT JOIN counts USING (lang, source, term)
), sums AS (
    SELECT *, sum(n) OVER (PARTITION BY lang, source)::HUGEINT AS total, sum(n) OVER (PARTITION BY lang, term)::HUGEINT AS lang_n,
           sum(n) OVER (PARTITION BY lang)::HUGEINT AS lang_total, count(*) OVER (PARTITION BY lang, source) AS v
    FROM grid
), shares AS (
    SELECT lang, source, term, n, 1 + 1000000000 * (n + 5) // (total + 5 * v) AS p,
           1 + 1000000000 * (lang_n + 5) // (lang_total + 5 * v) AS q
    FROM sums
), distances AS (
    SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL
), pairs AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
    FROM (SELECT DISTINCT lang, source FROM texts) a JOIN (SELECT DISTINCT lang, source FROM texts) b
         ON a.lang = b.lang AND a.source <> b.source
         LEFT JOIN distances d ON d.lang = a.lang AND d.source = a.source AND d.item = b.source
), overused AS (
    SELECT lang, source, 'term' AS part, term AS item, p - q AS value FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM (FROM pairs UNION ALL FROM overused)
QUALIFY part = 'pair' OR rank <= 50
