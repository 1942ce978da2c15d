SELECT dateid, CAST(SUM(revenue) AS DECIMAL(22, 2)) AS revenue
FROM {{gold_sales_month}} g GROUP BY dateid ORDER BY dateid DESC
