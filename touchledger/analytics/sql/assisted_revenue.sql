WITH roles AS (
    SELECT domain, keyword, sum(sales) > 0 AS closes,
        sum(sum(revenue)) OVER (PARTITION BY ip, journey_no) AS worth
    FROM journey_touches
    GROUP BY ip, journey_no, domain, keyword
)
SELECT domain, keyword,
    count(*) FILTER (closes) AS closed_journeys,
    round(sum(if(closes, worth, 0)), 2)::DOUBLE AS closed_revenue,
    count(*) FILTER (NOT closes) AS assisted_journeys,
    round(sum(if(closes, 0, worth)), 2)::DOUBLE AS assisted_revenue
FROM roles
WHERE worth > 0
GROUP BY ALL
