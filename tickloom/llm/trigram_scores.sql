-- What reports.language_model_scores returns, in DuckDB's dialect and without any hashing.
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, trim(unnest(words), '!"''(),.:;?[]') AS word
    FROM split
), grams AS (
    SELECT doc_id, place, unnest([1, 2, 3]) AS n,
        unnest([word, second || ' ' || word, third || ' ' || second || ' ' || word]) AS gram
    FROM (
        SELECT *, lag(word) OVER text AS second, lag(word, 2) OVER text AS third
        FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    )
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY gram) - count(*) OVER (PARTITION BY gram, doc_id) AS elsewhere
    FROM grams WHERE gram IS NOT NULL
), longest AS (
    SELECT doc_id, place, list(elsewhere ORDER BY n) AS counts, max(n) AS available,
        coalesce(max(n) FILTER (elsewhere > 0), 0) AS matched
    FROM counted GROUP BY ALL
), scored AS (
    SELECT doc_id, matched, (available - matched) * log10(0.4) + log10(
        CASE WHEN matched > 1
            THEN counts[matched] / (lag(counts) OVER (PARTITION BY doc_id ORDER BY place))[matched - 1]
            ELSE greatest(counts[1], 1) / greatest(count(*) OVER () - count(*) OVER (PARTITION BY doc_id), 1)
        END) AS score
    FROM longest
)
SELECT doc_id, count(score) AS n_words, coalesce(sum(score), 0) AS log10_score,
    pow(10, -avg(score)) AS perplexity,
    count(*) FILTER (matched = 0) AS n_unknown, count(*) FILTER (matched = 1) AS n_unigram,
    count(*) FILTER (matched = 2) AS n_bigram, count(*) FILTER (matched = 3) AS n_trigram
FROM documents LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
