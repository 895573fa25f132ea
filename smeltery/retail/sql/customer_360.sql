SELECT
    customer_id, customer_unique_id, customer_state, customer_status, customer_tenure_days,
    count(DISTINCT order_id) AS total_orders,
    ifnull(sum(total_payment_value), 0)::DECIMAL(18, 2) AS total_revenue,
    ifnull(avg(total_payment_value), 0)::DOUBLE AS avg_order_value,
    ifnull(sum(item_count), 0)::BIGINT AS total_items_ordered,
    ifnull(sum(contribution_margin), 0)::DECIMAL(18, 2) AS customer_lifetime_value,
    (SELECT ifnull(avg(total_delivery_days), 0) FROM fact_logistics l
        WHERE l.customer_key = md5(c.customer_id)) AS avg_delivery_time,
    (SELECT ifnull(avg(review_score), 0) FROM silver_orders o JOIN silver_reviews USING (order_id)
        WHERE o.customer_id = c.customer_id) AS avg_review_score,
    if(count(DISTINCT order_id) < 2, 'One-Time',
        if(count(DISTINCT order_id) < 5, 'Repeat', 'Loyal')) AS customer_segment
FROM dim_customer c LEFT JOIN fact_sales USING (customer_key)
GROUP BY 1, 2, 3, 4, 5
