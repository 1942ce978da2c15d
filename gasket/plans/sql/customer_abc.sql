-- Customers of 2025 by revenue; A while those before hold less than 80 %, B while less than 95 %.
WITH sold AS (SELECT customerid, sum(revenue) AS revenue FROM {{fact_sales}} WHERE dateid // 10000 = 2025 GROUP BY customerid),
ranked AS (SELECT customerid, revenue, row_number() OVER (ORDER BY revenue DESC, customerid) AS position,
                  sum(revenue) OVER (ORDER BY revenue DESC, customerid) AS upto, sum(revenue) OVER () AS total FROM sold)
SELECT customerid, revenue, position, CASE WHEN total > 0 THEN CAST(upto AS DOUBLE) / CAST(total AS DOUBLE) END AS running_share,
       CASE WHEN total <= 0 THEN 'C' WHEN (upto - revenue) * 100 < total * 80 THEN 'A'
            WHEN (upto - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END AS class
FROM ranked
