WITH converted AS (
    SELECT ip, journey_no, domain, keyword,
        (sum(revenue) OVER journey)::DOUBLE AS worth,
        count(*) OVER journey AS size,
        place IN (min(place) OVER journey, max(place) OVER journey) AS is_end,
        CASE WHEN count(hit_date) OVER journey = size
            THEN pow(2, (hit_time - max(hit_time) OVER journey) / 604800) ELSE 1 END AS weight
    FROM journey_touches
    WINDOW journey AS (PARTITION BY ip, journey_no)
    QUALIFY worth > 0
), shares AS (
    SELECT *, weight / sum(weight) OVER (PARTITION BY ip, journey_no) AS decay_share,
        CASE WHEN size = 1 THEN 1 WHEN size = 2 THEN 0.5 WHEN is_end THEN 0.4
            ELSE 0.2 / (size - 2) END AS position_share
    FROM converted
)
SELECT domain, keyword, sum(worth / size) AS linear_revenue,
    sum(worth * position_share) AS position_revenue, sum(worth * decay_share) AS decay_revenue
FROM shares
GROUP BY ALL
