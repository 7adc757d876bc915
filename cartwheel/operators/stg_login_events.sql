-- Login attempts staged at as_of = 2025-12-01 00:00:00.
SELECT event_id,
       CAST("timestamp" AS DATE) AS event_date,
       CAST(hour("timestamp") AS INTEGER) AS event_hour,
       user_id, session_id, status, ip_address,
       CASE WHEN json_valid(parameters) THEN json_extract_string(parameters, '$.device_type') END AS device_type,
       CASE WHEN json_valid(parameters) THEN json_extract_string(parameters, '$.app_version') END AS app_version,
       CASE WHEN json_valid(parameters) THEN json_extract_string(parameters, '$.country') END AS country,
       CASE WHEN json_valid(parameters) THEN json_extract_string(parameters, '$.login_method') END AS login_method,
       CASE WHEN json_valid(parameters) THEN json_extract_string(parameters, '$.os') END AS operating_system,
       CASE WHEN json_valid(parameters) THEN json_extract_string(parameters, '$.mac_address') END AS mac_address,
       TIMESTAMP '2025-12-01 00:00:00' AS load_timestamp,
       date_trunc('second', "timestamp" + INTERVAL 500 MILLISECOND) AS event_timestamp
FROM login_events
