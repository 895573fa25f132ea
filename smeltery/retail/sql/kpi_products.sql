WITH product AS (
    SELECT *, sum(total_sales) OVER (PARTITION BY product_name) AS category_sales,
        if(total_sales > 0, row_number() OVER (ORDER BY total_sales DESC, product_id), NULL)
            AS place
    FROM product_performance
)
SELECT
    count(*) AS total_products,
    count(DISTINCT product_name) AS total_categories,
    string_agg(product_name, ', ' ORDER BY place) FILTER (place <= 10) AS top_10_product_categories,
    max(product_name) FILTER (place = 1) AS top_1_product_name,
    max(total_sales) FILTER (place = 1) AS top_1_product_revenue,
    first(product_name ORDER BY category_sales DESC, product_name) AS best_performing_category,
    max(category_sales)::DECIMAL(18, 2) AS best_category_revenue,
    round(avg(avg_review_score)::DECIMAL(28, 10), 2)::DOUBLE AS avg_product_rating,
    round(avg(avg_selling_price)::DECIMAL(28, 10), 2)::DOUBLE AS avg_selling_price,
    count(*) FILTER (avg_review_score = 5) AS five_star_products,
    count(*) FILTER (avg_review_score < 3) AS low_rated_products,
    count(*) FILTER (total_sales = 0) AS products_without_sales,
    sum(total_units_sold)::BIGINT AS total_units_sold
FROM product
