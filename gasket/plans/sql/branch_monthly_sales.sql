-- Lines and revenue per branch and month from the sales fact.
SELECT CAST(f.dateid // 100 AS INTEGER) AS month, f.branchid, b.branchname,
       SUM(f.quantity) AS quantity, CAST(SUM(f.revenue) AS DECIMAL(22, 2)) AS revenue
FROM {{fact_sales}} f LEFT JOIN branches b ON f.branchid = b.branchid
GROUP BY 1, 2, 3 ORDER BY month, branchid
