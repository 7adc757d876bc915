-- Status changes per status on 2025-11-20, plus their total.
WITH statuses(status) AS (
    VALUES ('placed'), ('processing'), ('shipped'), ('delivered'),
           ('cancelled'), ('returned'), ('refunded'), ('final')
),
batch AS (
    SELECT status FROM order_status_events WHERE CAST("timestamp" AS DATE) = DATE '2025-11-20'
),
per_status AS (
    SELECT s.status, (SELECT count(*) FROM batch b WHERE b.status = s.status) AS changes
    FROM statuses s
)
SELECT status, changes FROM per_status
UNION ALL
SELECT 'total', sum(changes) FROM per_status
