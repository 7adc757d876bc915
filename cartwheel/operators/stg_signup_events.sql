-- Signups staged at as_of = 2025-12-01 00:00:00.
SELECT signup_id, user_id,
       CAST("timestamp" AS DATE) AS signup_date,
       CAST(hour("timestamp") AS INTEGER) AS signup_hour,
       signup_method, email, first_name, last_name,
       first_name || ' ' || last_name AS full_name,
       address, country, city, state, postal_code,
       TIMESTAMP '2025-12-01 00:00:00' AS load_timestamp,
       date_trunc('second', "timestamp" + INTERVAL 500 MILLISECOND) AS event_timestamp
FROM signup_events
