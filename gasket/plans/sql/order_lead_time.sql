-- Days from order to delivery per branch and month of the order.
WITH waits AS (SELECT o.branchid, CAST(date_trunc('month', o.orderdate) AS DATE) AS month, d.deliverydate - o.orderdate AS days
               FROM cylinder_orders o LEFT JOIN deliveries d USING (logisticsid))
SELECT branchid, month, count(*) AS orders, count(days) AS delivered,
       quantile_cont(CAST(days AS DOUBLE), 0.5) AS median_days, quantile_cont(CAST(days AS DOUBLE), 0.9) AS p90_days
FROM waits GROUP BY branchid, month
