WITH owned AS (
    SELECT touch_seq, place, code
    FROM last_touch_event_time
    JOIN parsed_hits USING (hit_seq)
    JOIN event_codes USING (hit_seq)
), views AS (
    SELECT touch_seq, min(place) AS reached FROM owned WHERE code = '2' GROUP BY ALL
), carts AS (
    SELECT touch_seq, min(place) AS reached FROM owned JOIN views USING (touch_seq)
    WHERE code = '12' AND place >= views.reached GROUP BY ALL
), checkouts AS (
    SELECT touch_seq, min(place) AS reached FROM owned JOIN carts USING (touch_seq)
    WHERE code = '11' AND place >= carts.reached GROUP BY ALL
), purchases AS (
    SELECT touch_seq, min(place) AS reached FROM owned JOIN checkouts USING (touch_seq)
    WHERE code = '1' AND place >= checkouts.reached GROUP BY ALL
)
SELECT domain, keyword, count(*) AS touches, count(views.reached) AS viewed,
    count(carts.reached) AS carted, count(checkouts.reached) AS checked_out,
    count(purchases.reached) AS purchased
FROM touch_hits
LEFT JOIN views ON views.touch_seq = hit_seq
LEFT JOIN carts ON carts.touch_seq = hit_seq
LEFT JOIN checkouts ON checkouts.touch_seq = hit_seq
LEFT JOIN purchases ON purchases.touch_seq = hit_seq
GROUP BY ALL
