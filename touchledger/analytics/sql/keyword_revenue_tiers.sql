WITH totals AS (
    SELECT keyword, sum(revenue) AS own, sum(sum(revenue)) OVER () AS everything
    FROM credited_sales
    GROUP BY keyword
)
SELECT keyword, row_number() OVER ranking AS position, round(own, 2)::DOUBLE AS revenue,
    (sum(own) OVER ranking)::DOUBLE / everything::DOUBLE AS cumulative_share,
    CASE WHEN sum(own) OVER ranking - own < everything * 0.8 THEN 'head'
        WHEN sum(own) OVER ranking - own < everything * 0.95 THEN 'middle'
        ELSE 'tail' END AS tier
FROM totals
WINDOW ranking AS (ORDER BY own DESC, keyword)
