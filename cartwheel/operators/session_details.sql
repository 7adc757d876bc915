-- Clickstream events with typed payload columns.
SELECT event_id, "timestamp", user_id, session_id, event_type,
       CASE WHEN json_valid(parameters) THEN json_extract_string(parameters, '$.page_name') END AS page_name,
       CASE WHEN json_valid(parameters) THEN json_extract_string(parameters, '$.page_url') END AS page_url,
       CASE WHEN json_valid(parameters) THEN json_extract_string(parameters, '$.referrer_url') END AS referrer_url,
       CASE WHEN json_valid(parameters) THEN json_extract_string(parameters, '$.search_query') END AS search_query,
       CASE WHEN json_valid(parameters) AND json_type(parameters, '$.results_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(parameters, '$.results_count') AS INTEGER) END AS results_count,
       CASE WHEN json_valid(parameters) THEN json_extract_string(parameters, '$.product_id') END AS product_id,
       CASE WHEN json_valid(parameters) THEN json_extract_string(parameters, '$.product_name') END AS product_name,
       CASE WHEN json_valid(parameters) THEN json_extract_string(parameters, '$.product_category') END AS product_category,
       CASE WHEN json_valid(parameters) THEN CAST(round(TRY_CAST(json_extract_string(parameters, '$.product_price') AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) END AS product_price,
       CASE WHEN json_valid(parameters) AND json_type(parameters, '$.quantity') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(parameters, '$.quantity') AS INTEGER) END AS quantity,
       CASE WHEN json_valid(parameters) THEN CAST(round(TRY_CAST(json_extract_string(parameters, '$.cart_total') AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) END AS cart_total,
       CASE WHEN json_valid(parameters) AND json_type(parameters, '$.items_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(parameters, '$.items_count') AS INTEGER) END AS items_count,
       CASE WHEN json_valid(parameters) THEN json_extract_string(parameters, '$.order_id') END AS order_id,
       CASE WHEN json_valid(parameters) AND json_type(parameters, '$.rating') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(parameters, '$.rating') AS INTEGER) END AS rating,
       CASE WHEN json_valid(parameters) AND json_type(parameters, '$.review_length') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(parameters, '$.review_length') AS INTEGER) END AS review_length,
       CASE WHEN event_type = 'purchase' AND json_valid(parameters)
                 AND json_type(parameters, '$.order_contents') = 'ARRAY'
            THEN list_transform(CAST(json_extract(parameters, '$.order_contents') AS JSON[]), lambda x: {
                'product_id': json_extract_string(x, '$.product_id'),
                'product_name': json_extract_string(x, '$.product_name'),
                'product_category': json_extract_string(x, '$.product_category'),
                'quantity': CASE WHEN json_type(x, '$.quantity') IN ('BIGINT', 'UBIGINT')
                                 THEN TRY_CAST(json_extract_string(x, '$.quantity') AS INTEGER) END,
                'price': CAST(round(TRY_CAST(json_extract_string(x, '$.price') AS DECIMAL(38,18)), 2) AS DECIMAL(10,2))})
       END AS order_contents
FROM session_events
