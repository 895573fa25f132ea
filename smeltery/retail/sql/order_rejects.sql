SELECT order_id, reason, span AS delivery_time_days FROM judged_orders WHERE reason IS NOT NULL
