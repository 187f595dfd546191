-- Order versions loaded more than 24 hours after their update time.
SELECT order_id, updated_at, loaded_at, (epoch_us(loaded_at) - epoch_us(updated_at)) / 3600000000.0 AS delay_hours
FROM raw_orders WHERE loaded_at > updated_at + INTERVAL 24 HOUR
