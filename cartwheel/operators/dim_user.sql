-- User dimension at as_of = 2025-12-01 00:00:00: one row per signup row.
WITH logins AS (
    SELECT user_id,
           min(CAST("timestamp" AS DATE)) AS first_login_date,
           max(CAST("timestamp" AS DATE)) AS last_login_date,
           count("timestamp") AS total_logins,
           count(DISTINCT CAST("timestamp" AS DATE)) AS login_days
    FROM login_events
    GROUP BY user_id
),
purchases AS (
    SELECT user_id,
           min(CAST(order_date AS DATE)) AS first_purchase_date,
           max(CAST(order_date AS DATE)) AS last_purchase_date
    FROM shop_orders
    GROUP BY user_id
)
SELECT s.user_id,
       CAST(s."timestamp" AS DATE) AS signup_date,
       l.first_login_date,
       CAST(l.first_login_date - CAST(s."timestamp" AS DATE) AS INTEGER) AS days_to_first_login,
       l.last_login_date,
       CAST(DATE '2025-12-01' - l.last_login_date AS INTEGER) AS days_since_last_login,
       l.total_logins,
       l.login_days,
       s.signup_method,
       s.country,
       s.state,
       s.city,
       p.user_id IS NOT NULL AS has_purchased,
       p.first_purchase_date,
       CAST(p.first_purchase_date - l.first_login_date AS INTEGER) AS days_to_first_purchase,
       p.last_purchase_date,
       CAST(DATE '2025-12-01' - p.last_purchase_date AS INTEGER) AS days_since_last_purchase
FROM signup_events s
LEFT JOIN logins l ON s.user_id = l.user_id
LEFT JOIN purchases p ON s.user_id = p.user_id
