-- Raw order rows breaking a row rule, with the broken rule names.
SELECT order_id, updated_at,
       concat_ws(',', CASE WHEN NOT (quantity > 0) THEN 'positive_quantity' END,
                      CASE WHEN NOT (upper(trim(currency)) IN ('USD', 'EUR', 'GBP')) THEN 'known_currency' END,
                      CASE WHEN NOT (order_date = CAST(order_ts AS DATE)) THEN 'date_matches' END) AS failed_rules
FROM raw_orders
WHERE NOT coalesce(quantity > 0, true) OR NOT coalesce(upper(trim(currency)) IN ('USD', 'EUR', 'GBP'), true)
   OR NOT coalesce(order_date = CAST(order_ts AS DATE), true)
