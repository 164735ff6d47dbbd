WITH split AS (
    SELECT hit_seq, regexp_split_to_array(keyword, '[' || (FROM white_space) || ']+') AS tokens
    FROM touch_hits
), placed AS (
    SELECT hit_seq, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS word_no FROM split
), terms AS (
    SELECT hit_seq, word AS term, 1 AS words FROM placed
    UNION
    SELECT hit_seq, word || ' ' || lead(word) OVER (PARTITION BY hit_seq ORDER BY word_no), 2
    FROM placed
)
SELECT term, words, count(DISTINCT keyword) AS keywords, count(*) AS touches,
    sum(sales)::BIGINT AS sales, round(sum(revenue), 2)::DOUBLE AS revenue
FROM terms
JOIN touch_outcomes USING (hit_seq)
WHERE term IS NOT NULL
GROUP BY ALL
