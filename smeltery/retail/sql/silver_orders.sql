SELECT
    order_id,
    customer_id,
    upper(trim(order_status, ' ')) AS order_status,
    t[1] AS order_purchase_timestamp,
    t[2] AS order_approved_at,
    t[3] AS order_delivered_carrier_date,
    t[4] AS order_delivered_customer_date,
    t[5] AS order_estimated_delivery_date
FROM judged_orders
WHERE reason IS NULL
