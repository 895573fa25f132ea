SELECT
    s.* EXCLUDE (customer_key, seller_key, product_key, order_date_key) RENAME (
        total_price AS price, total_freight AS freight_value, total_payment_value AS payment_value),
    customer_id, customer_city, customer_state,
    seller_id, seller_city, seller_state,
    product_id,
    total_delivery_days AS delivery_time,
    delivery_status,
    ifnull(review_score, 0) AS review_score
FROM fact_sales s
LEFT JOIN fact_reviews USING (order_id)
LEFT JOIN dim_customer USING (customer_key)
LEFT JOIN fact_logistics USING (order_id)
LEFT JOIN silver_sellers ON md5(seller_id) = seller_key
LEFT JOIN silver_products ON md5(product_id) = product_key
