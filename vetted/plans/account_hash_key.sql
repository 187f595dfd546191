-- SHA-256 of the length-prefixed, NULL-marked (site, customer_no).
SELECT account_id, sha256(
  CASE WHEN trim(site) IS NULL THEN '~' ELSE octet_length(encode(trim(site))) || ':' || trim(site) END || '|' ||
  CASE WHEN trim(customer_no) IS NULL THEN '~' ELSE octet_length(encode(trim(customer_no))) || ':' || trim(customer_no) END) AS hash_key
FROM accounts
