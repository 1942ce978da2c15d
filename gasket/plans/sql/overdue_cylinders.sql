-- Per customer: cylinders delivered on or before 2025-12-16 (30 days before
-- 2026-01-15) and not picked up, with the oldest such delivery.
WITH per AS (
  SELECT o.customerid, COUNT(DISTINCT l.serialno) AS open_cylinders, MIN(d.deliverydate) AS oldest_delivery
  FROM order_lines l
  JOIN cylinder_orders o ON l.orderid = o.orderid
  JOIN deliveries d ON o.logisticsid = d.logisticsid
  WHERE d.deliverydate IS NOT NULL AND d.pickupdate IS NULL AND d.deliverydate <= DATE '2025-12-16'
  GROUP BY o.customerid)
SELECT p.customerid, a.customername, p.open_cylinders, p.oldest_delivery,
       CAST(date_diff('day', p.oldest_delivery, DATE '2026-01-15') AS INTEGER) AS max_days_out
FROM per p LEFT JOIN accounts a ON p.customerid = a.customerid
ORDER BY open_cylinders DESC, customerid
