SELECT
    md5(order_id || '-' || payment_sequential) AS payment_key,
    *,
    payment_value::DOUBLE / payment_installments AS installment_amount
FROM silver_payments
