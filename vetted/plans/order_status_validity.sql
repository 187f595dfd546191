-- Share of raw order rows with an accepted status, as stored and cleaned.
SELECT count(*) AS rows,
       count(*) FILTER (WHERE status IN ('placed','shipped','completed','cancelled','returned')) AS exact_valid,
       count(*) FILTER (WHERE lower(trim(status)) IN ('placed','shipped','completed','cancelled','returned')) AS normalized_valid,
       exact_valid / rows AS exact_share, normalized_valid / rows AS normalized_share
FROM raw_orders
