-- Unavailable when any delivery is still out, else Available when one came
-- back, else the stored status.
WITH trips AS (
  SELECT l.serialno,
         bool_or(d.deliverydate IS NOT NULL AND d.pickupdate IS NULL) AS out_now,
         bool_or(d.deliverydate IS NOT NULL AND d.pickupdate IS NOT NULL) AS came_back
  FROM order_lines l
  JOIN cylinder_orders o ON l.orderid = o.orderid
  JOIN deliveries d ON o.logisticsid = d.logisticsid
  GROUP BY l.serialno)
SELECT c.serialno,
       CASE WHEN t.out_now THEN 'Unavailable' WHEN t.came_back THEN 'Available' ELSE c.cylinderstatus END AS cylinderstatus
FROM cylinders c LEFT JOIN trips t ON c.serialno = t.serialno
