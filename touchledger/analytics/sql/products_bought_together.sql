WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS holding FROM basket_products
)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS baskets,
    a.holding AS baskets_a, b.holding AS baskets_b,
    count(*) * (SELECT count(DISTINCT hit_seq) FROM counted) / (a.holding * b.holding) AS lift
FROM counted AS a
JOIN counted AS b ON a.hit_seq = b.hit_seq AND a.product < b.product
GROUP BY a.product, b.product, a.holding, b.holding
