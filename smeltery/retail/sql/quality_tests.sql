SELECT * EXCLUDE (allowed), if(failures <= allowed, 'pass', severity) AS status
FROM (VALUES
    ('customers', 'customer_id', 'unique', 'error', 0, (SELECT count(*) FROM (
        SELECT 1 FROM silver_customers GROUP BY customer_id HAVING count(*) > 1))),
    ('customers', 'customer_city', 'not_null', 'error', 0,
        (SELECT count(*) FROM silver_customers WHERE customer_city IS NULL)),
    ('customers', 'customer_city', 'not_empty', 'error', 0,
        (SELECT count(*) FROM silver_customers WHERE trim(customer_city, ' ') = '')),
    ('customers', 'customer_state', 'matches', 'error', 0,
        (SELECT count(*) FROM silver_customers WHERE customer_state NOT SIMILAR TO '[A-Z][A-Z]')),
    ('orders', 'order_id', 'unique', 'error', 0, (SELECT count(*) FROM (
        SELECT 1 FROM silver_orders GROUP BY order_id HAVING count(*) > 1))),
    ('reviews', 'review_score', 'between', 'error', 0,
        (SELECT count(*) FROM silver_reviews WHERE review_score NOT BETWEEN 1 AND 5)),
    ('order_items', 'order_item_id', 'unique_combination', 'error', 0, (SELECT count(*) FROM (
        SELECT 1 FROM silver_order_items GROUP BY order_id, order_item_id HAVING count(*) > 1))),
    ('order_items', 'shipping_limit_date', 'not_null', 'error', 0,
        (SELECT count(*) FROM silver_order_items WHERE shipping_limit_date IS NULL)),
    ('order_items', 'price', 'not_null', 'error', 0,
        (SELECT count(*) FROM silver_order_items WHERE price IS NULL)),
    ('order_items', 'price', 'expression', 'error', 0,
        (SELECT count(*) FROM silver_order_items WHERE price < 0)),
    ('geolocation', 'geolocation_state', 'length', 'error', 0,
        (SELECT count(*) FROM silver_geolocation WHERE length(geolocation_state) != 2)),
    ('payments', 'payment_type', 'accepted', 'warn', 0,
        (SELECT count(*) FROM silver_payments WHERE payment_type NOT IN (
            'credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined', 'unknown'))),
    ('order_items', 'freight_value', 'between', 'warn', 0,
        (SELECT count(*) FROM silver_order_items WHERE freight_value NOT BETWEEN 0 AND 500)),
    ('order_items', 'price', 'between', 'warn', 100,
        (SELECT count(*) FROM silver_order_items WHERE price NOT BETWEEN 0 AND 10000)),
    ('geolocation', 'geolocation_city', 'length', 'warn', 0, (SELECT count(*)
        FROM silver_geolocation WHERE length(geolocation_city) NOT BETWEEN 2 AND 100)),
    ('sellers', 'seller_id', 'length', 'warn', 0,
        (SELECT count(*) FROM silver_sellers WHERE length(seller_id) != 32)),
    ('sellers', 'seller_city', 'matches', 'warn', 50,
        (SELECT count(*) FROM silver_sellers WHERE regexp_matches(seller_city, '[^a-z0-9 -]'))),
    ('sellers', 'seller_city', 'not_matches', 'warn', 0,
        (SELECT count(*) FROM silver_sellers WHERE regexp_matches(seller_city, '\s\s')))
) results (model, column_name, check_name, severity, allowed, failures)
