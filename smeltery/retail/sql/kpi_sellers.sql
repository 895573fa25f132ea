WITH seller (id, city, state, orders, revenue, units, freight, speed, punctual, score) AS (
    SELECT * FROM seller_performance
), sums AS (
    SELECT
        count(*) AS total_sellers,
        count(*) FILTER (orders > 0) AS active_sellers,
        count(*) FILTER (score >= 4.5) AS top_rated_sellers,
        count(*) FILTER (punctual > 90) AS excellent_delivery_sellers,
        sum(revenue)::DECIMAL(18, 2) AS total_seller_revenue,
        sum(orders)::BIGINT AS total_orders_fulfilled,
        sum(units)::BIGINT AS total_units_sold,
        round(avg(speed)::DECIMAL(28, 10), 1)::DOUBLE AS avg_seller_fulfillment_speed
    FROM seller
), ratios AS (
    SELECT
        100 * max(revenue) / nullif(sum(revenue), 0) AS top_seller_contribution_percentage,
        avg(score) AS avg_seller_rating,
        avg(punctual) AS avg_on_time_delivery_percentage,
        avg(revenue) AS avg_revenue_per_seller,
        avg(freight) AS avg_freight_cost_per_order,
        avg(orders) AS avg_orders_per_seller
    FROM seller
)
SELECT sums.*, round(COLUMNS(ratios.*)::DECIMAL(28, 10), 2)::DOUBLE
FROM sums POSITIONAL JOIN ratios
