SELECT
    product_id,
    product_category_name AS product_name,
    ifnull(sum(total_payment_value), 0)::DECIMAL(18, 2) AS total_sales,
    ifnull(sum(item_count), 0)::BIGINT AS total_units_sold,
    ifnull(avg(total_price::DOUBLE / item_count), 0) AS avg_selling_price,
    (SELECT ifnull(avg(review_score), 0)
        FROM silver_order_items i JOIN silver_reviews USING (order_id)
        WHERE i.product_id = p.product_id) AS avg_review_score,
    ifnull(sum(contribution_margin), 0)::DECIMAL(18, 2) AS contribution_margin_per_product
FROM silver_products p LEFT JOIN fact_sales ON product_key = md5(product_id)
GROUP BY product_id, product_name
