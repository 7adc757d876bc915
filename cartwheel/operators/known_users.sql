-- Distinct user ids of login attempts.
SELECT DISTINCT user_id FROM login_events
