WITH days AS (SELECT DISTINCT customerid, orderdate FROM cylinder_orders WHERE orderdate <= DATE '2026-01-15'),
gaps AS (SELECT customerid, orderdate, orderdate - lag(orderdate) OVER (PARTITION BY customerid ORDER BY orderdate) AS gap FROM days),
usual AS (SELECT customerid, max(orderdate) AS last_orderdate, median(gap) AS usual_gap FROM gaps GROUP BY customerid)
SELECT a.customerid, a.customername, a.salespersonid, u.last_orderdate, u.usual_gap,
       (DATE '2026-01-15' - u.last_orderdate) - u.usual_gap AS overdue_days
FROM accounts a JOIN usual u USING (customerid)
WHERE a.customerstatus = 'Active' AND (DATE '2026-01-15' - u.last_orderdate) - u.usual_gap > 0
