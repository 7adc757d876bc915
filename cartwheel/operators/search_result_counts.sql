-- Catalog names containing each search query, ignoring case.
WITH searches AS (
    SELECT event_id, session_id,
           CASE WHEN json_valid(parameters) THEN json_extract_string(parameters, '$.search_query') END AS search_query
    FROM session_events
    WHERE event_type = 'search'
),
counts AS (
    SELECT q.search_query, count(p.product_name) AS n
    FROM (SELECT DISTINCT search_query FROM searches WHERE search_query IS NOT NULL) q
    LEFT JOIN products p ON contains(lower(p.product_name), lower(q.search_query))
    GROUP BY q.search_query
)
SELECT s.event_id, s.session_id, s.search_query, c.n AS result_count
FROM searches s LEFT JOIN counts c ON s.search_query = c.search_query
