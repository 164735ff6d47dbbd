WITH outcomes AS (
    SELECT received_date, revenue,
        CASE WHEN revenue < 0 THEN 'refund'
            WHEN revenue = 0 THEN 'zero'
            WHEN hit_seq IN (SELECT hit_seq FROM credited_sales) THEN 'credited'
            WHEN ip IN (SELECT ip FROM touch_hits) THEN 'searched_later'
            ELSE 'never_searched' END AS outcome
    FROM parsed_hits
    JOIN hit_delays USING (hit_seq)
    WHERE is_purchase
)
SELECT received_date, outcome, count(*) AS purchases, sum(revenue)::DOUBLE AS revenue
FROM outcomes
GROUP BY ALL
