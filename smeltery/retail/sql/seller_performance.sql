SELECT
    seller_id, seller_city, seller_state,
    count(DISTINCT order_id) AS total_orders_fulfilled,
    ifnull(sum(total_payment_value), 0)::DECIMAL(18, 2) AS total_revenue_generated,
    ifnull(sum(item_count), 0)::BIGINT AS total_units_sold,
    ifnull(avg(total_freight), 0)::DOUBLE AS freight_cost_per_order,
    ifnull(avg(total_delivery_days), 0) AS avg_delivery_time_from_seller,
    ifnull(avg(100 * (delivery_status = 'On Time')::INT), 0) AS on_time_delivery_percentage,
    (SELECT ifnull(avg(review_score), 0)
        FROM silver_order_items i JOIN silver_reviews USING (order_id)
        WHERE i.seller_id = s.seller_id) AS avg_seller_review_score
FROM silver_sellers s
LEFT JOIN fact_sales ON seller_key = md5(seller_id)
LEFT JOIN fact_logistics USING (order_id)
GROUP BY seller_id, seller_city, seller_state
