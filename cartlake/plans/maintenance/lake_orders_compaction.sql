SELECT *, coalesce(strftime(order_purchase_timestamp::DATE, '%Y-%m'), 'unknown') AS purchase_month FROM lake_orders
