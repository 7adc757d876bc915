-- Groups of accounts that devices or emails connect, found by spreading the smallest user id.
WITH RECURSIVE uses AS (
    SELECT DISTINCT user_id, 'device ' || lower(trim(CASE WHEN json_valid(parameters) THEN json_extract_string(parameters, '$.mac_address') END)) AS key
    FROM login_events WHERE status = 'success' AND user_id IS NOT NULL
    UNION
    SELECT user_id, 'email ' || lower(trim(email)) FROM signup_events WHERE user_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM uses a JOIN uses b ON a.key = b.key
    WHERE a.key NOT IN ('device ', 'email ')
),
accounts AS (
    SELECT user_id FROM login_events WHERE user_id IS NOT NULL UNION SELECT user_id FROM signup_events WHERE user_id IS NOT NULL
),
reached AS (
    SELECT user_id, user_id AS other FROM accounts
    UNION
    SELECT r.user_id, l.b FROM reached r JOIN links l ON l.a = r.other
),
grouped AS (SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY user_id)
SELECT * FROM grouped
