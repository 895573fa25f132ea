WITH delivery AS (
    SELECT total_delivery_days AS span, delivery_status = 'Delayed' AS late,
        -delivery_vs_estimate_days AS overdue
    FROM fact_logistics
)
SELECT
    count(*) AS total_deliveries,
    round(avg(span)::DECIMAL(28, 10), 1)::DOUBLE AS avg_delivery_time_days,
    median(span) AS median_delivery_time_days,
    round(avg(if(late, 0, 100))::DECIMAL(28, 10), 2)::DOUBLE AS on_time_delivery_percentage,
    round(avg(if(late, 100, 0))::DECIMAL(28, 10), 2)::DOUBLE AS delayed_delivery_percentage,
    round((avg(overdue) FILTER (late))::DECIMAL(28, 10), 1)::DOUBLE AS avg_delay_days,
    max(overdue) FILTER (late) AS max_delay_days
FROM delivery
