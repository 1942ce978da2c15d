-- Lines delivered and picked up on the order date itself, per order date,
-- customer, branch area, product, cylinder type and driver.
SELECT CAST(year(o.orderdate) * 10000 + month(o.orderdate) * 100 + day(o.orderdate) AS INTEGER) AS dateid,
       o.customerid, b.areaid, c.productid, c.cylindertypeid, d.driverid,
       COUNT(*) FILTER (WHERE d.deliverydate = o.orderdate) AS deliveryquantity,
       COUNT(*) FILTER (WHERE d.pickupdate = o.orderdate) AS pickupquantity
FROM order_lines l
JOIN cylinder_orders o ON l.orderid = o.orderid
JOIN cylinders c ON l.serialno = c.serialno
JOIN deliveries d ON o.logisticsid = d.logisticsid
JOIN branches b ON o.branchid = b.branchid
GROUP BY 1, 2, 3, 4, 5, 6
