WITH version AS (
    SELECT
        *,
        [order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
            order_delivered_customer_date, order_estimated_delivery_date] AS written,
        [if(regexp_full_match(w, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?') AND w >= '0001',
            try_strptime(w, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']), NULL) FOR w IN written] AS t,
        list_count(written) = 5 AND list_count(
            [nullif(trim(x, ' '), '') FOR x IN [order_id, customer_id, order_status]]) = 3 AS whole
    FROM shop_orders
), screened AS (
    SELECT
        *,
        CASE
            WHEN NOT whole THEN 'incomplete'
            WHEN 1 < row_number() OVER (PARTITION BY whole, order_id
                ORDER BY written[1] DESC, customer_id, order_status, written) THEN 'duplicate'
            WHEN list_count(t) < 5 THEN 'unreadable_time'
        END AS flaw
    FROM version
), timed AS (
    SELECT *, if(flaw IS NULL, t[4]::DATE - t[1]::DATE, NULL)::INT AS span FROM screened
), fenced AS (
    SELECT *, quantile_cont(span, 0.25) OVER () AS q1, quantile_cont(span, 0.75) OVER () AS q3
    FROM timed
)
SELECT
    *,
    coalesce(flaw, CASE
        WHEN t[4] < t[1] THEN 'delivery_before_purchase'
        WHEN t[4] < t[3] THEN 'delivery_before_carrier'
        WHEN t[2] < t[1] THEN 'approval_before_purchase'
        WHEN t[5] < t[1] THEN 'estimated_before_purchase'
        WHEN greatest(q1 - span, span - q3) > 1.5 * (q3 - q1) THEN 'delivery_time_outlier'
    END) AS reason
FROM fenced
