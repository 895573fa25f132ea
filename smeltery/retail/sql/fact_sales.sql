SELECT
    md5(concat_ws('-', order_id, product_id, seller_id)) AS sales_key,
    order_id,
    md5(customer_id) AS customer_key,
    md5(seller_id) AS seller_key,
    md5(product_id) AS product_key,
    strftime(order_purchase_timestamp, '%Y%m%d')::INT AS order_date_key,
    order_purchase_timestamp,
    order_status,
    sum(price::VARCHAR::DECIMAL(18, 2))::DECIMAL(18, 2) AS total_price,
    sum(freight_value::VARCHAR::DECIMAL(18, 2))::DECIMAL(18, 2) AS total_freight,
    (SELECT coalesce(sum(payment_value), 0) FROM silver_payments p
        WHERE p.order_id = i.order_id)::DECIMAL(18, 2) AS total_payment_value,
    (total_price - total_freight)::DECIMAL(18, 2) AS contribution_margin,
    count(*) AS item_count
FROM silver_order_items i JOIN silver_orders USING (order_id)
GROUP BY order_id, product_id, seller_id, customer_id, order_purchase_timestamp, order_status
