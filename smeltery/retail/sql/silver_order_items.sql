WITH line AS (
    SELECT * REPLACE (
        if(regexp_full_match(shipping_limit_date, '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
                AND shipping_limit_date NOT LIKE '%/0000 %',
            try_strptime(shipping_limit_date, '%m/%d/%Y %H:%M'), NULL) AS shipping_limit_date)
    FROM shop_order_items i
    WHERE order_id || product_id || seller_id || i.shipping_limit_date IS NOT NULL
        AND regexp_full_match(order_item_id, '\d+') AND ltrim(order_item_id, '0') != ''
)
SELECT DISTINCT ON (order_id, order_item_id) *
FROM line
ORDER BY shipping_limit_date DESC NULLS FIRST, price DESC, freight_value DESC, product_id, seller_id
