SELECT
    product_category_name,
    sum(payment_value)::DECIMAL(18, 2) AS total_revenue,
    sum(item_count)::BIGINT AS total_units,
    avg(nullif(review_score, 0)) AS avg_rating,
    sum(contribution_margin)::DECIMAL(18, 2) AS category_profitability
FROM sales_orders_wide JOIN silver_products USING (product_id)
GROUP BY ALL
