-- Day after the latest status event, else the day of the earliest order.
SELECT coalesce(
           CAST((SELECT max("timestamp") FROM order_status_events) AS DATE) + 1,
           (SELECT min(CAST(order_date AS DATE)) FROM shop_orders)
       ) AS resume_date
