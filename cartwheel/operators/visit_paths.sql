-- Searches followed in their session by a view, an add to cart and a purchase within 30 minutes.
WITH e AS (
    SELECT session_id, event_type, event_id, "timestamp" AS t,
           row_number() OVER (PARTITION BY session_id ORDER BY "timestamp", event_id) AS n
    FROM session_events WHERE session_id IS NOT NULL AND "timestamp" IS NOT NULL
),
viewed AS (
    SELECT a.session_id, a.n AS n0, min(b.n) AS n1 FROM e a JOIN e b ON a.session_id = b.session_id AND b.n > a.n
    WHERE a.event_type = 'search' AND b.event_type = 'product_view' GROUP BY ALL
),
carted AS (
    SELECT v.session_id, v.n0, v.n1, min(b.n) AS n2 FROM viewed v JOIN e b ON v.session_id = b.session_id AND b.n > v.n1
    WHERE b.event_type = 'add_to_cart' GROUP BY ALL
),
bought AS (
    SELECT c.session_id, c.n0, c.n1, c.n2, min(b.n) AS n3 FROM carted c JOIN e b ON c.session_id = b.session_id AND b.n > c.n2
    WHERE b.event_type = 'purchase' GROUP BY ALL
)
SELECT s0.event_id AS start_event_id, b.session_id, [s0.event_id, s1.event_id, s2.event_id, s3.event_id] AS event_ids,
       [s0.t, s1.t, s2.t, s3.t] AS times
FROM bought b
JOIN e s0 ON s0.session_id = b.session_id AND s0.n = b.n0
JOIN e s1 ON s1.session_id = b.session_id AND s1.n = b.n1
JOIN e s2 ON s2.session_id = b.session_id AND s2.n = b.n2
JOIN e s3 ON s3.session_id = b.session_id AND s3.n = b.n3
WHERE s3.t - s0.t <= INTERVAL 30 MINUTE
