WITH heads AS (SELECT o.*, d.deliverydate, d.pickupdate FROM cylinder_orders o LEFT JOIN deliveries d USING (logisticsid)),
trips AS {{_trips}}
SELECT 'no_lines' AS rule, orderid, CAST(NULL AS VARCHAR) AS serialno FROM heads WHERE orderid NOT IN (SELECT orderid FROM order_lines)
UNION SELECT 'unknown_customer', orderid, NULL FROM heads WHERE customerid NOT IN (SELECT customerid FROM accounts)
UNION SELECT 'unknown_branch', orderid, NULL FROM heads WHERE branchid NOT IN (SELECT branchid FROM branches)
UNION SELECT 'unknown_payment', orderid, NULL FROM heads WHERE paymentid NOT IN (SELECT paymentid FROM payment_methods)
UNION SELECT 'unknown_delivery', orderid, NULL FROM heads WHERE logisticsid NOT IN (SELECT logisticsid FROM deliveries)
UNION SELECT 'delivered_before_order', orderid, NULL FROM heads WHERE deliverydate < orderdate
UNION SELECT 'picked_up_before_delivery', orderid, NULL FROM heads WHERE pickupdate < deliverydate
UNION SELECT 'picked_up_undelivered', orderid, NULL FROM heads WHERE pickupdate IS NOT NULL AND deliverydate IS NULL
UNION SELECT 'unknown_order', orderid, serialno FROM order_lines WHERE orderid NOT IN (SELECT orderid FROM cylinder_orders)
UNION SELECT 'unknown_cylinder', orderid, serialno FROM order_lines WHERE serialno NOT IN (SELECT serialno FROM cylinders)
UNION SELECT 'delivered_while_out', t.orderid, t.serialno
FROM trips t JOIN trips u ON u.serialno = t.serialno AND u.orderid <> t.orderid AND u.deliverydate <= t.deliverydate
                         AND (u.pickupdate IS NULL OR u.pickupdate > t.deliverydate)
