WITH bought AS (
    SELECT *,
        -- The unit price in cents, rounded half-up in whole numbers.
        CASE WHEN amount > 0
            THEN ((amount::DECIMAL(38, 6) * 1000000)::HUGEINT + 5000::HUGEINT * quantity)
                // (10000::HUGEINT * quantity) END AS cents
    FROM line_items
    WHERE product <> '' AND quantity > 0 AND hit_seq IN (SELECT hit_seq FROM filter_purchases)
), priced AS (
    SELECT *,
        CASE WHEN count(cents) OVER same >= 3
            THEN quantity * quantile_disc(cents, 0.5) OVER same * 0.01 END AS expected
    FROM bought
    WINDOW same AS (PARTITION BY product)
)
SELECT hit_seq, position, product,
    CASE WHEN amount IS NULL THEN 'unreadable'
        WHEN amount >= 0 AND 2 * amount::DECIMAL(38, 6) < expected THEN 'low'
        WHEN amount > 2 * expected THEN 'high' END AS reason,
    amount::DOUBLE AS amount, expected::DOUBLE AS expected, domain, keyword
FROM priced
JOIN last_touch_event_time USING (hit_seq)
WHERE reason IS NOT NULL
