WITH payment AS (
    SELECT DISTINCT ON (order_id, payment_sequential)
        *,
        lower(trim(payment_type, ' ')) AS spelling,
        try_cast(payment_value::VARCHAR AS DECIMAL(10, 2)) AS amount,
        (amount * 100)::DOUBLE AS cents
    FROM shop_payments
    WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL
    ORDER BY payment_value DESC, payment_type, payment_installments
), fenced AS (
    SELECT *, quantile_cont(cents, 0.25) OVER () AS q1, quantile_cont(cents, 0.75) OVER () AS q3
    FROM payment
)
SELECT
    order_id,
    payment_sequential,
    coalesce(MAP {
        'credit card': 'credit_card', 'card': 'credit_card',
        'bank_slip': 'boleto', 'bank slip': 'boleto',
        'gift_card': 'voucher',
        'debit card': 'debit_card',
        'undefined': 'not_defined', 'unknown': 'not_defined'
    }[spelling], spelling) AS payment_type,
    payment_installments,
    amount AS payment_value
FROM fenced
WHERE payment_installments > 0 AND cents > 0
    AND cents BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
