-- Non-empty carts of sessions that never purchased.
WITH RECURSIVE cart_events AS (
    SELECT session_id, event_id, "timestamp",
           event_type = 'add_to_cart' AS is_add,
           json_extract_string(parameters, '$.product_id') AS product_id,
           json_extract_string(parameters, '$.product_name') AS product_name,
           CASE WHEN json_type(parameters, '$.quantity') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(parameters, '$.quantity') AS INTEGER) END AS quantity,
           CAST(round(TRY_CAST(json_extract_string(parameters, '$.product_price') AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) AS price
    FROM session_events
    WHERE event_type IN ('add_to_cart', 'remove_from_cart') AND session_id IS NOT NULL
      AND json_valid(parameters)
),
steps AS (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY "timestamp" ASC NULLS LAST, event_id) AS n
    FROM cart_events
    WHERE product_id IS NOT NULL AND quantity IS NOT NULL
),
replay(session_id, n, cart) AS (
    SELECT DISTINCT session_id, CAST(0 AS BIGINT),
           CAST([] AS STRUCT(product_id VARCHAR, product_name VARCHAR, quantity INTEGER, price DECIMAL(10,2))[])
    FROM session_events WHERE session_id IS NOT NULL
    UNION ALL
    SELECT r.session_id, s.n,
           CASE WHEN s.is_add
                THEN list_append(r.cart, {'product_id': s.product_id, 'product_name': s.product_name,
                                          'quantity': s.quantity, 'price': s.price})
                WHEN list_position(list_transform(r.cart, lambda x: x.product_id = s.product_id AND x.quantity = s.quantity), true) IS NULL
                THEN r.cart
                ELSE list_concat(
                    r.cart[1 : list_position(list_transform(r.cart, lambda x: x.product_id = s.product_id AND x.quantity = s.quantity), true) - 1],
                    r.cart[list_position(list_transform(r.cart, lambda x: x.product_id = s.product_id AND x.quantity = s.quantity), true) + 1 :])
           END
    FROM replay r JOIN steps s ON s.session_id = r.session_id AND s.n = r.n + 1
),
carts AS (
    SELECT session_id, arg_max(cart, n) AS cart FROM replay GROUP BY session_id
),
summary AS (
    SELECT c.session_id,
           (SELECT CASE WHEN count(*) FILTER (WHERE l.price IS NULL) > 0 THEN NULL
                        ELSE CAST(sum(l.price * l.quantity) AS DECIMAL(12,2)) END
            FROM (SELECT unnest(c.cart) AS l)) AS cart_total,
           CAST(len(c.cart) AS INTEGER) AS items_count
    FROM carts c
    WHERE len(c.cart) > 0
)
,
per_session AS (
    SELECT session_id,
           arg_min_null(user_id, ("timestamp" IS NULL, "timestamp", event_id)) AS user_id,
           max("timestamp") AS last_event,
           count(*) FILTER (WHERE event_type = 'purchase') AS purchases
    FROM session_events WHERE session_id IS NOT NULL GROUP BY session_id
)
SELECT s.session_id, p.user_id, s.items_count AS line_count, s.cart_total AS cart_value, p.last_event
FROM summary s JOIN per_session p ON s.session_id = p.session_id
WHERE p.purchases = 0
