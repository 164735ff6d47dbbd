WITH RECURSIVE keywords AS (
    SELECT keyword, count(*) AS touches, sum(revenue) AS revenue FROM touch_outcomes GROUP BY ALL
), cuts AS (
    SELECT keyword, unnest(range(length(keyword) + 1)) AS cut FROM keywords
    WHERE length(keyword) >= 5
), patterns AS (
    -- Two keywords are one edit apart if they agree around a gap of at most one character.
    SELECT keyword, substr(keyword, 1, cut) AS head,
        unnest([substr(keyword, cut + 1), substr(keyword, cut + 2)]) AS tail
    FROM cuts
), links AS (
    SELECT DISTINCT a.keyword AS a, b.keyword AS b
    FROM patterns AS a
    JOIN patterns AS b USING (head, tail)
), reach AS (
    SELECT keyword AS origin, keyword FROM keywords
    UNION
    SELECT origin, b FROM reach JOIN links ON a = keyword
)
SELECT origin AS keyword, first(keyword ORDER BY touches DESC, keyword) AS main_keyword,
    count(*) AS group_size, round(sum(revenue), 2)::DOUBLE AS group_revenue
FROM reach
JOIN keywords USING (keyword)
GROUP BY origin
