WITH exact AS (
    SELECT
        avg(100 * (customer_status = 'Active')::INT) AS active_customers_percentage,
        avg(100 * (customer_status = 'Inactive')::INT) AS customer_churn_rate,
        avg(100 * (total_orders > 1)::INT) AS repeat_purchase_rate,
        avg(customer_lifetime_value) AS avg_customer_lifetime_value,
        median(customer_lifetime_value::DOUBLE) AS median_customer_lifetime_value,
        avg(total_orders) AS avg_orders_per_customer,
        avg(avg_order_value) AS avg_order_value,
        avg(avg_review_score) AS avg_customer_review_score
    FROM customer_360
), others AS (
    SELECT
        count(*) AS total_customers,
        count(*) FILTER (customer_status = 'Active') AS active_customers_12m,
        count(*) FILTER (customer_segment = 'Loyal') AS loyal_customers,
        count(*) FILTER (customer_segment = 'Repeat') AS repeat_customers,
        count(*) FILTER (customer_segment = 'One-Time') AS one_time_customers,
        sum(customer_lifetime_value)::DECIMAL(18, 2) AS total_customer_lifetime_value,
        round(avg(customer_tenure_days)) AS avg_customer_tenure_days,
        round(avg(avg_delivery_time)::DECIMAL(28, 10), 1)::DOUBLE AS avg_delivery_time_days
    FROM customer_360
)
SELECT others.*, round(COLUMNS(exact.*)::DECIMAL(28, 10), 2)::DOUBLE
FROM others POSITIONAL JOIN exact
