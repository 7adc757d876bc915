-- Visits: events of one user without a pause of more than half an hour.
WITH e AS (
    SELECT *, coalesce("timestamp" - lag("timestamp") OVER w > INTERVAL 30 MINUTE, TRUE) AS begins
    FROM session_events WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY "timestamp", event_id)
),
v AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY "timestamp", event_id ROWS UNBOUNDED PRECEDING) AS visit FROM e
)
SELECT max(event_id) FILTER (begins) AS first_event_id, user_id, min("timestamp") AS started_at, max("timestamp") AS ended_at,
       count(*) AS event_count, count(DISTINCT session_id) AS session_count,
       count(*) FILTER (event_type = 'purchase') AS purchases
FROM v GROUP BY user_id, visit
