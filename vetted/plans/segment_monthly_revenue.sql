-- Monthly decimal revenue and order count per customer market segment.
SELECT CAST(date_trunc('month', o.o_orderdate) AS TIMESTAMP) AS month, c.c_mktsegment AS segment,
       CAST(sum(CAST(o.o_totalprice AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue, count(*) AS orders
FROM orders o LEFT JOIN customer c ON o.o_custkey = c.c_custkey
GROUP BY ALL
