-- Order revenue per line return flag, each order counted once per flag.
WITH flags AS (SELECT DISTINCT l_orderkey, l_returnflag FROM lineitem)
SELECT f.l_returnflag AS returnflag, CAST(sum(CAST(o.o_totalprice AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue,
       count(*) AS orders
FROM orders o LEFT JOIN flags f ON o.o_orderkey = f.l_orderkey
GROUP BY ALL
