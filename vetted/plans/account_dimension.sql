-- Account dimension at the padded (site, customer_no) key.
WITH f AS (
  SELECT *, trim(site) AS s, trim(customer_no) AS c FROM accounts
  WHERE lower(trim(status)) = 'active' AND lower(trim(order_flag)) = 'y' AND lower(trim(channel)) <> 'national'),
v AS (SELECT *, lpad(s, 4, '0') || lpad(c, 7, '0') AS account_key FROM f
      WHERE regexp_full_match(s, '[0-9]{1,4}') AND regexp_full_match(c, '[0-9]{1,7}'))
SELECT account_key, account_id, customer_id, lower(trim(channel)) AS channel, opened_at,
       count(*) OVER (PARTITION BY account_key) AS accounts
FROM v QUALIFY row_number() OVER (PARTITION BY account_key ORDER BY opened_at, account_id) = 1
