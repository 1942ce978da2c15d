SELECT DISTINCT l.serialno, l.orderid, o.branchid, o.customerid, o.orderdate, d.driverid, d.deliverydate, d.pickupdate
FROM order_lines l JOIN cylinder_orders o USING (orderid) JOIN deliveries d USING (logisticsid)
