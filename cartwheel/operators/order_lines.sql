-- Order lines announced by purchase events.
WITH purchases AS (
    SELECT event_id,
           json_extract_string(parameters, '$.order_id') AS order_id,
           CAST(json_extract(parameters, '$.order_contents') AS JSON[]) AS contents
    FROM session_events
    WHERE event_type = 'purchase' AND json_valid(parameters)
      AND json_type(parameters, '$.order_contents') = 'ARRAY'
),
positions AS (
    SELECT event_id, order_id, contents, unnest(generate_series(1, len(contents))) AS position
    FROM purchases
),
lines AS (
    SELECT event_id, order_id, position, contents[position] AS line FROM positions
),
typed AS (
    SELECT event_id, position, order_id,
           json_extract_string(line, '$.product_id') AS product_id,
           json_extract_string(line, '$.product_name') AS product_name,
           json_extract_string(line, '$.product_category') AS product_category,
           CASE WHEN json_type(line, '$.quantity') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(line, '$.quantity') AS INTEGER) END AS quantity,
           CAST(round(TRY_CAST(json_extract_string(line, '$.price') AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) AS unit_price
    FROM lines
)
SELECT event_id, CAST(position AS INTEGER) AS position, order_id, product_id, product_name, product_category,
       quantity, unit_price, CAST(unit_price * quantity AS DECIMAL(12,2)) AS line_total
FROM typed
