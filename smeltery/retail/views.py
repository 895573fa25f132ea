"""Reporting views over the star schema.

Several reports count a sale once per review of its order. Reviews are pre-aggregated per order
and used as a weight, which gives the same results without join fan-out.
"""

from smeltery.functions.fragments import money_sum, skew_join_condition, unrounded_mean
from smeltery.operators.reshape import COPIES_PER_TASK
from smeltery.plans.views import SqlView

REVIEWS_PER_ORDER = """(
    SELECT order_id, count(*) AS reviews, sum(review_score) AS stars
    FROM $fact_reviews GROUP BY order_id)"""


def _mean_scores_sql(table: str, entity: str) -> str:
    """Return a subquery for the mean review score per product, seller or customer.

    Each row of ``table`` contributes all reviews of its order. Grouping by the downstream join key
    avoids an extra shuffle and tells Spark the key is unique, so it can eliminate that join when
    the score is not selected.
    """
    return f"""(
        SELECT md5({entity}_id) AS {entity}_key, sum(stars) / sum(reviews) AS score
        FROM {table} t JOIN {REVIEWS_PER_ORDER} r {skew_join_condition("t", "r", "order_id")}
        GROUP BY md5({entity}_id))"""


def _dimension_sql(entity: str, *attributes: str) -> str:
    """Return a subquery for the key, ID and given attributes of each customer, seller or product.

    Dimensions are already deduplicated by ID, so grouping by the key does not change the result. It
    tells Spark the key is unique, so it can eliminate the join when these columns are not selected.
    """
    columns = ", ".join(
        f"first({entity}_{name}) AS {entity}_{name}" for name in ("id", *attributes)
    )
    return f"(SELECT {entity}_key, {columns} FROM $dim_{entity} GROUP BY {entity}_key)"


# Estimated versus actual delivery for every delivered order.
DELIVERY_PERFORMANCE = SqlView("""
SELECT
    order_id,
    order_purchase_timestamp AS purchase_timestamp,
    order_delivered_customer_date AS delivery_timestamp,
    order_estimated_delivery_date AS estimated_delivery_date,
    total_delivery_days AS actual_delivery_time,
    delivery_vs_estimate_days AS estimated_vs_actual_difference,
    delivery_status
FROM $fact_logistics
""")

# Each review with the total negative and positive review counts.
REVIEW_SCORE_ANALYSIS = SqlView("""
SELECT
    review_id, order_id, review_score, review_creation_date, review_sentiment,
    response_time_days AS time_to_review,
    (SELECT count_if(review_sentiment = 'Negative') FROM $fact_reviews) AS n_negative_reviews,
    (SELECT count_if(review_sentiment = 'Positive') FROM $fact_reviews) AS n_positive_reviews
FROM $fact_reviews
""")

# One row per sale and review of its order, with customer, seller, product and delivery columns.
# Reviews are joined as counts per score (at most five rows per order) and then exploded, with large
# counts split into chunks. Only chunks after the first are repartitioned; both union branches reuse
# the same upstream shuffles.
SALES_ORDERS_WIDE = SqlView(f"""
WITH per_order AS (
    SELECT order_id, review_score, reviews, total_delivery_days, delivery_status
    FROM (SELECT order_id, review_score, count(*) AS reviews FROM $fact_reviews GROUP BY ALL)
    FULL JOIN $fact_logistics USING (order_id)
), counted AS (
    SELECT s.*, review_score, ifnull(reviews, 1) AS copies, total_delivery_days, delivery_status
    FROM $fact_sales s LEFT JOIN per_order o {skew_join_condition("s", "o", "order_id")}
), cut AS (
    SELECT *, explode(sequence(1, copies, {COPIES_PER_TASK})) AS first_copy FROM counted
), chunks AS (
    SELECT * FROM cut WHERE first_copy = 1
    UNION ALL
    SELECT /*+ REPARTITION(200) */ * FROM cut WHERE first_copy > 1
), repeated AS (
    SELECT *, explode(sequence(first_copy, least(first_copy + {COPIES_PER_TASK - 1}, copies)))
    FROM chunks
)
SELECT
    sales_key, order_id, order_purchase_timestamp, order_status,
    c.customer_id, customer_city, customer_state,
    v.seller_id, seller_city, seller_state,
    p.product_id,
    total_price AS price,
    total_freight AS freight_value,
    total_payment_value AS payment_value,
    contribution_margin,
    item_count,
    total_delivery_days AS delivery_time,
    delivery_status,
    zeroifnull(review_score) AS review_score
FROM repeated s
LEFT JOIN {_dimension_sql("customer", "city", "state")} c {skew_join_condition("s", "c", "customer_key")}
LEFT JOIN {_dimension_sql("seller", "city", "state")} v {skew_join_condition("s", "v", "seller_key")}
LEFT JOIN {_dimension_sql("product")} p {skew_join_condition("s", "p", "product_key")}
""")

# Sales, price, review score and margin per product. Missing metrics default to 0.
PRODUCT_PERFORMANCE = SqlView(f"""
WITH sold AS (
    SELECT
        product_key,
        {money_sum("total_payment_value")} AS revenue,
        sum(item_count) AS units,
        avg(double(total_price) / item_count) AS unit_price,
        {money_sum("contribution_margin")} AS margin
    FROM $fact_sales GROUP BY product_key
)
SELECT
    product_id,
    product_category_name AS product_name,
    zeroifnull(revenue) AS total_sales,
    zeroifnull(units) AS total_units_sold,
    zeroifnull(unit_price) AS avg_selling_price,
    zeroifnull(score) AS avg_review_score,
    zeroifnull(margin) AS contribution_margin_per_product,
    product_key
FROM $dim_product
LEFT JOIN sold USING (product_key)
LEFT JOIN {_mean_scores_sql("$silver_order_items", "product")} USING (product_key)
""")

# Orders, revenue, on-time delivery rate and review score per seller. Missing metrics default to 0.
SELLER_PERFORMANCE = SqlView(f"""
WITH sold AS (
    SELECT
        seller_key,
        count(DISTINCT s.order_id) AS orders,
        {money_sum("total_payment_value")} AS revenue,
        sum(item_count) AS units,
        {unrounded_mean("total_freight")} AS freight,
        avg(total_delivery_days) AS delivery_days,
        avg(int(delivery_status = 'On Time') * 100) AS on_time
    FROM $fact_sales s LEFT JOIN $fact_logistics d {skew_join_condition("s", "d", "order_id")}
    GROUP BY seller_key
)
SELECT
    seller_key, seller_id, seller_city, seller_state,
    zeroifnull(orders) AS total_orders_fulfilled,
    zeroifnull(revenue) AS total_revenue_generated,
    zeroifnull(units) AS total_units_sold,
    zeroifnull(freight) AS freight_cost_per_order,
    zeroifnull(delivery_days) AS avg_delivery_time_from_seller,
    zeroifnull(on_time) AS on_time_delivery_percentage,
    zeroifnull(score) AS avg_seller_review_score
FROM $dim_seller
LEFT JOIN sold USING (seller_key)
LEFT JOIN {_mean_scores_sql("$silver_order_items", "seller")} USING (seller_key)
""")

# Revenue, units, rating and margin of each category that has sales.
CATEGORY_PERFORMANCE = SqlView(f"""
WITH sold AS (
    SELECT
        product_key,
        sum(total_payment_value * ifnull(reviews, 1)) AS revenue,
        sum(item_count * ifnull(reviews, 1)) AS units,
        sum(contribution_margin * ifnull(reviews, 1)) AS margin,
        sum(stars) AS stars,
        sum(reviews) AS reviews
    FROM $fact_sales s LEFT JOIN {REVIEWS_PER_ORDER} r {skew_join_condition("s", "r", "order_id")}
    GROUP BY product_key
)
SELECT
    product_category_name,
    {money_sum("revenue")} AS total_revenue,
    sum(units) AS total_units,
    sum(stars) / sum(reviews) AS avg_rating,
    {money_sum("margin")} AS category_profitability
FROM sold JOIN $dim_product USING (product_key)
GROUP BY product_category_name
""")

# Spending, delivery time, review score and segment per customer.
CUSTOMER_360 = SqlView(f"""
WITH bought AS (
    SELECT
        customer_key,
        count(DISTINCT order_id) AS orders,
        {money_sum("total_payment_value")} AS revenue,
        {unrounded_mean("total_payment_value")} AS order_value,
        sum(item_count) AS units,
        {money_sum("contribution_margin")} AS margin
    FROM $fact_sales GROUP BY customer_key
), waited AS (
    SELECT customer_key, avg(total_delivery_days) AS delivery_days
    FROM $fact_logistics GROUP BY customer_key
)
SELECT
    customer_key, customer_id, customer_unique_id, customer_city, customer_state,
    first_order_date, last_order_date, customer_status, customer_tenure_days,
    zeroifnull(orders) AS total_orders,
    zeroifnull(revenue) AS total_revenue,
    zeroifnull(order_value) AS avg_order_value,
    zeroifnull(units) AS total_items_ordered,
    zeroifnull(margin) AS customer_lifetime_value,
    zeroifnull(delivery_days) AS avg_delivery_time,
    zeroifnull(score) AS avg_review_score,
    CASE WHEN orders >= 5 THEN 'Loyal' WHEN orders >= 2 THEN 'Repeat' ELSE 'One-Time' END
        AS customer_segment
FROM $dim_customer
LEFT JOIN bought USING (customer_key)
LEFT JOIN waited USING (customer_key)
LEFT JOIN {_mean_scores_sql("$silver_orders", "customer")} USING (customer_key)
""")
