-- Runs of three or more failed logins of one account, and the login that followed.
WITH a AS (
    SELECT *, row_number() OVER w AS n, lead(status) OVER w AS next_status, lead("timestamp") OVER w AS next_time
    FROM login_events WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY "timestamp", event_id)
),
f AS (
    SELECT *, n - row_number() OVER (PARTITION BY user_id ORDER BY n) AS run FROM a WHERE status = 'failed'
)
SELECT arg_min(event_id, n) AS first_event_id, user_id, count(*) AS failures, min("timestamp") AS started_at,
       max("timestamp") AS ended_at, count(DISTINCT ip_address) AS ip_count,
       max(next_time) FILTER (next_status = 'success') AS success_at
FROM f GROUP BY user_id, run HAVING count(*) >= 3
