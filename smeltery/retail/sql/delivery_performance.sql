SELECT
    order_id,
    bought AS purchase_timestamp,
    came AS delivery_timestamp,
    due AS estimated_delivery_date,
    (came::DATE - bought::DATE)::INT AS actual_delivery_time,
    (due::DATE - came::DATE)::INT AS estimated_vs_actual_difference,
    if(came > due, 'Delayed', 'On Time') AS delivery_status
FROM silver_orders o (order_id, customer_id, status, bought, approved, shipped, came, due)
WHERE status = 'DELIVERED'
