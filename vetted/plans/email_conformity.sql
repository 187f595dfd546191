-- Share of e-mail addresses of the form local@domain.tld.
SELECT count(*) AS rows, count(email) AS non_null,
       count(*) FILTER (WHERE regexp_matches(email, '^[^@\s]+@[^@\s]+\.[^@\s]+$')) AS conforming,
       conforming / NULLIF(non_null, 0) AS conforming_share
FROM raw_customers
