SELECT ip, journey_no, arg_min(hit_seq, place) AS first_touch_seq,
    arg_max(hit_seq, place) AS last_touch_seq, count(*) AS touches, sum(sales)::BIGINT AS sales,
    sum(revenue)::DOUBLE AS revenue
FROM journey_touches
GROUP BY ALL
