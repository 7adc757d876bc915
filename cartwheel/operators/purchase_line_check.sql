-- Announced purchase lines (first purchase event per order) against stored lines.
WITH purchases AS (
    SELECT event_id,
           json_extract_string(parameters, '$.order_id') AS order_id,
           CAST(json_extract(parameters, '$.order_contents') AS JSON[]) AS contents
    FROM session_events
    WHERE event_type = 'purchase' AND json_valid(parameters)
      AND json_type(parameters, '$.order_contents') = 'ARRAY'
),
lines AS (
    SELECT event_id, order_id, unnest(contents) AS line FROM purchases
),
announced_all AS (
    SELECT event_id, order_id,
           json_extract_string(line, '$.product_id') AS product_id,
           CASE WHEN json_type(line, '$.quantity') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(line, '$.quantity') AS INTEGER) END AS quantity,
           CAST(round(TRY_CAST(json_extract_string(line, '$.price') AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) AS unit_price
    FROM lines WHERE order_id IS NOT NULL
),
announced AS (
    SELECT a.* FROM announced_all a
    WHERE a.event_id = (SELECT min(b.event_id) FROM announced_all b WHERE b.order_id = a.order_id)
),
both_sides AS (
    SELECT order_id, product_id, quantity, unit_price, 1 AS a, 0 AS s FROM announced
    UNION ALL
    SELECT order_id, product_id, quantity, unit_price, 0, 1 FROM order_items WHERE order_id IS NOT NULL
),
per_line AS (
    SELECT order_id, product_id, quantity, unit_price, sum(a) AS a, sum(s) AS s
    FROM both_sides GROUP BY order_id, product_id, quantity, unit_price
)
SELECT order_id, sum(a) AS announced_lines, sum(s) AS stored_lines,
       sum(a) > 0 AND sum(s) > 0 AND bool_and(a = s) AS matches
FROM per_line GROUP BY order_id
