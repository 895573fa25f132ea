WITH sale AS (
    SELECT *, total_payment_value AS paid, order_date_key // 100 AS period
    FROM fact_sales LEFT JOIN fact_reviews USING (order_id)
), sums AS (
    SELECT
        sum(paid)::DECIMAL(18, 2) AS total_sales_revenue,
        count(DISTINCT order_id) AS total_orders,
        sum(contribution_margin)::DECIMAL(18, 2) AS total_gross_margin,
        sum(total_freight)::DECIMAL(18, 2) AS total_freight_cost,
        sum(item_count)::BIGINT AS total_items_sold,
        (sum(paid) FILTER (period = 202409))::DECIMAL(18, 2) AS current_month_revenue,
        count(DISTINCT order_id) FILTER (period = 202409) AS current_month_orders
    FROM sale
), ratios AS (
    SELECT
        avg(paid) AS average_order_value,
        avg(item_count) AS avg_items_per_order,
        100 * sum(contribution_margin) / nullif(sum(paid), 0) AS gross_margin_percentage,
        100 * sum(total_freight) / nullif(sum(paid), 0) AS freight_cost_percentage,
        100 * sum(paid) FILTER (period = 202409)
            / nullif(sum(paid) FILTER (period = 202408), 0) - 100 AS sales_growth_mom_percentage,
        100 * sum(paid) FILTER (period // 100 = 2024)
            / nullif(sum(paid) FILTER (period // 100 = 2023), 0) - 100
            AS sales_growth_yoy_percentage
    FROM sale
)
SELECT sums.*, round(COLUMNS(ratios.*)::DECIMAL(28, 10), 2)::DOUBLE
FROM sums POSITIONAL JOIN ratios
