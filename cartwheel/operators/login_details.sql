-- All nine login payload keys as text.
SELECT event_id, user_id, status,
       CASE WHEN json_valid(parameters) THEN json_extract_string(parameters, '$.device_type') END AS device_type,
       CASE WHEN json_valid(parameters) THEN json_extract_string(parameters, '$.os') END AS os,
       CASE WHEN json_valid(parameters) THEN json_extract_string(parameters, '$.mac_address') END AS mac_address,
       CASE WHEN json_valid(parameters) THEN json_extract_string(parameters, '$.login_method') END AS login_method,
       CASE WHEN json_valid(parameters) THEN json_extract_string(parameters, '$.country') END AS country,
       CASE WHEN json_valid(parameters) THEN json_extract_string(parameters, '$.city') END AS city,
       CASE WHEN json_valid(parameters) THEN json_extract_string(parameters, '$.browser') END AS browser,
       CASE WHEN json_valid(parameters) THEN json_extract_string(parameters, '$.app_version') END AS app_version,
       CASE WHEN json_valid(parameters) THEN json_extract_string(parameters, '$.failure_reason') END AS failure_reason
FROM login_events
