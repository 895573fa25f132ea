"""Single-row KPI views for the marketplace."""

from smeltery.functions.fragments import (
    cents,
    mean,
    mean_of_means,
    money_mean,
    money_sum,
    percentage,
    ratio,
    share,
)
from smeltery.plans.views import SqlView
from smeltery.retail.views import REVIEWS_PER_ORDER


def _revenue_growth_sql(offset_column: str) -> str:
    """Return a SQL aggregate for the percent revenue change from the previous to current period."""
    current, previous = (
        cents(f"sum(revenue) FILTER (WHERE {offset_column} = {n})") for n in (0, 1)
    )
    return percentage(f"{current} - {previous}", previous)


# Activity, churn, repeat rate, lifetime value and segments. Values are bucketed into ranges of
# 65,536 cents and only the median's bucket is searched, which avoids a single-task global sort.
CUSTOMERS = SqlView(f"""
WITH value_counts AS (
    SELECT value, shiftright(value, 16) AS bucket, count(*) AS n
    FROM (SELECT {cents("customer_lifetime_value")} AS value FROM $customer_360)
    GROUP BY value
), buckets AS (
    SELECT
        bucket,
        sum(n) AS inside,
        sum(sum(n)) OVER (ORDER BY bucket) - sum(n) AS below,
        sum(sum(n)) OVER () AS total
    FROM value_counts GROUP BY bucket
), middle AS (
    SELECT value, n, total, below + sum(n) OVER (PARTITION BY bucket ORDER BY value) AS through
    FROM value_counts JOIN buckets USING (bucket)
    WHERE total BETWEEN 2 * below AND 2 * (below + inside)
)
SELECT
    count(*) AS total_customers,
    count_if(customer_status = 'Active') AS active_customers_12m,
    count_if(customer_segment = 'Loyal') AS loyal_customers,
    count_if(customer_segment = 'Repeat') AS repeat_customers,
    count_if(customer_segment = 'One-Time') AS one_time_customers,
    {share("customer_status = 'Active'")} AS active_customers_percentage,
    {share("customer_status = 'Inactive'")} AS customer_churn_rate,
    {share("total_orders > 1")} AS repeat_purchase_rate,
    {money_sum("customer_lifetime_value")} AS total_customer_lifetime_value,
    {money_mean("customer_lifetime_value")} AS avg_customer_lifetime_value,
    (SELECT round(avg(value)) / 100 FROM middle
        WHERE total BETWEEN 2 * (through - n) AND 2 * through) AS median_customer_lifetime_value,
    {mean("total_orders", 2)} AS avg_orders_per_customer,
    {mean_of_means("avg_order_value", 2)} AS avg_order_value,
    {mean("customer_tenure_days", 0)} AS avg_customer_tenure_days,
    {mean_of_means("avg_delivery_time", 1)} AS avg_delivery_time_days,
    {mean_of_means("avg_review_score", 2)} AS avg_customer_review_score
FROM $customer_360
""")

# Delivery time, on-time rate and delay duration. The exact median keeps one count per distinct
# value, which is cheap because whole days have low cardinality.
LOGISTICS = SqlView(f"""
SELECT
    count(*) AS total_deliveries,
    {mean("total_delivery_days", 1)} AS avg_delivery_time_days,
    median(total_delivery_days) AS median_delivery_time_days,
    {share("delivery_status = 'On Time'")} AS on_time_delivery_percentage,
    {share("delivery_status = 'Delayed'")} AS delayed_delivery_percentage,
    {mean("delay", 1)} AS avg_delay_days,
    max(delay) AS max_delay_days
FROM (
    SELECT *, if(delivery_status = 'Delayed', abs(delivery_vs_estimate_days), NULL) AS delay
    FROM $fact_logistics
)
""")

# Best-selling products, top category, ratings and unsold products.
PRODUCTS = SqlView(f"""
WITH best_sellers AS (
    SELECT struct(-total_sales AS lag, product_id, product_name, total_sales) AS entry
    FROM $product_performance WHERE total_sales > 0
    ORDER BY entry LIMIT 10
), categories AS (
    SELECT product_name AS name, {money_sum("total_sales")} AS revenue
    FROM $product_performance GROUP BY product_name
), totals AS (
    SELECT
        (SELECT sort_array(collect_list(entry)) FROM best_sellers HAVING count(*) > 0) AS top,
        (SELECT struct(count(*) AS n, min(struct(-revenue AS lag, name, revenue)) AS best)
            FROM categories) AS category,
        count(*) AS total_products,
        {mean_of_means("avg_review_score", 2)} AS avg_product_rating,
        {mean_of_means("avg_selling_price", 2)} AS avg_selling_price,
        count_if(avg_review_score = 5) AS five_star_products,
        count_if(avg_review_score < 3) AS low_rated_products,
        count_if(total_sales = 0) AS products_without_sales,
        sum(total_units_sold) AS total_units_sold
    FROM $product_performance
)
SELECT
    total_products,
    category.n AS total_categories,
    array_join(top.product_name, ', ') AS top_10_product_categories,
    top[0].product_name AS top_1_product_name,
    top[0].total_sales AS top_1_product_revenue,
    category.best.name AS best_performing_category,
    category.best.revenue AS best_category_revenue,
    * EXCEPT (top, category, total_products)
FROM totals
""")

# Score distribution, sentiment and response time. Percentages are relative to reviewed orders.
REVIEWS = SqlView(f"""
WITH per_order AS (
    SELECT
        count(*) AS reviews,
        sum(review_score) AS stars,
        count(response_time_days) AS answers,
        sum(response_time_days) AS answer_days,
        bit_or(shiftleft(1, review_score)) AS scores_given,
        count_if(review_sentiment = 'Positive') AS positive,
        count_if(review_sentiment = 'Neutral') AS neutral,
        count_if(review_sentiment = 'Negative') AS negative
    FROM $fact_reviews GROUP BY order_id
)
SELECT
    count(*) AS total_reviews,
    {ratio("sum(stars)", "sum(reviews)", 2)} AS avg_review_score,
    {share("getbit(scores_given, 5) = 1")} AS five_star_percentage,
    {share("getbit(scores_given, 4) = 1")} AS four_star_percentage,
    {share("getbit(scores_given, 3) = 1")} AS three_star_percentage,
    {share("getbit(scores_given, 2) = 1")} AS two_star_percentage,
    {share("getbit(scores_given, 1) = 1")} AS one_star_percentage,
    sum(positive) AS total_positive_reviews,
    sum(negative) AS total_negative_reviews,
    {percentage("sum(positive)", "count(*)")} AS positive_review_rate,
    {percentage("sum(negative)", "count(*)")} AS negative_review_rate,
    {ratio("sum(answer_days)", "sum(answers)", 1)} AS avg_review_response_time_days,
    count_if(positive > 0) AS positive_sentiment_count,
    count_if(neutral > 0) AS neutral_sentiment_count,
    count_if(negative > 0) AS negative_sentiment_count
FROM per_order
""")

# Revenue, growth, margin and freight share, counting a sale once per review of its order.
SALES = SqlView(f"""
WITH per_order AS (
    SELECT
        order_id,
        max(order_month) AS order_month,
        bool_or(order_status IN ('CANCELED', 'CANCELLED', 'UNAVAILABLE')) AS called_off,
        count(*) AS sales,
        sum(total_payment_value) AS revenue,
        sum(contribution_margin) AS margin,
        sum(total_freight) AS freight,
        sum(item_count) AS units
    FROM $fact_sales GROUP BY order_id
), weighted AS (
    SELECT
        months_between(trunc($as_of, 'month'), order_month) AS months_back,
        year($as_of) - year(order_month) AS years_back,
        called_off,
        sales * ifnull(reviews, 1) AS sales,
        revenue * ifnull(reviews, 1) AS revenue,
        margin * ifnull(reviews, 1) AS margin,
        freight * ifnull(reviews, 1) AS freight,
        units * ifnull(reviews, 1) AS units
    FROM per_order LEFT JOIN {REVIEWS_PER_ORDER} USING (order_id)
)
SELECT
    {money_sum("revenue")} AS total_sales_revenue,
    count(*) AS total_orders,
    {ratio(cents("sum(revenue)"), "sum(sales) * 100", 2)} AS average_order_value,
    {_revenue_growth_sql("months_back")} AS sales_growth_mom_percentage,
    {_revenue_growth_sql("years_back")} AS sales_growth_yoy_percentage,
    {money_sum("margin")} AS total_gross_margin,
    {percentage(cents("sum(margin)"), cents("sum(revenue)"))} AS gross_margin_percentage,
    {percentage(cents("sum(freight)"), cents("sum(revenue)"))} AS freight_cost_percentage,
    {money_sum("freight")} AS total_freight_cost,
    {ratio("sum(units)", "sum(sales)", 2)} AS avg_items_per_order,
    sum(units) AS total_items_sold,
    {money_sum("if(months_back = 0, revenue, NULL)")} AS current_month_revenue,
    count_if(months_back = 0) AS current_month_orders,
    {share("called_off")} AS return_cancelled_rate
FROM weighted
""")

# Activity, ratings, on-time delivery and the top seller's share of revenue.
SELLERS = SqlView(f"""
SELECT
    count(*) AS total_sellers,
    count_if(total_orders_fulfilled > 0) AS active_sellers,
    count_if(avg_seller_review_score >= 4.5) AS top_rated_sellers,
    count_if(on_time_delivery_percentage > 90) AS excellent_delivery_sellers,
    {money_sum("revenue")} AS total_seller_revenue,
    sum(total_orders_fulfilled) AS total_orders_fulfilled,
    sum(total_units_sold) AS total_units_sold,
    {percentage(cents("max(revenue)"), cents("sum(revenue)"))}
        AS top_seller_contribution_percentage,
    {mean_of_means("avg_seller_review_score", 2)} AS avg_seller_rating,
    {mean_of_means("on_time_delivery_percentage", 2)} AS avg_on_time_delivery_percentage,
    {money_mean("revenue")} AS avg_revenue_per_seller,
    {mean_of_means("avg_delivery_time_from_seller", 1)} AS avg_seller_fulfillment_speed,
    {mean_of_means("freight_cost_per_order", 2)} AS avg_freight_cost_per_order,
    {mean("total_orders_fulfilled", 2)} AS avg_orders_per_seller
FROM (SELECT *, total_revenue_generated AS revenue FROM $seller_performance)
""")
