-- December 2025 order lines widened with order, customer, customer area,
-- cylinder, product and branch attributes.
SELECT o.orderid, o.logisticsid, o.orderdate, l.serialno, l.price, c.productid, c.cylinderstatus,
       p.producttype, p.productcategory, a.customerstatus, a.customerid,
       ar.region, ar.province, ar.city, ar.barangay, b.branchname
FROM order_lines l
JOIN cylinder_orders o ON l.orderid = o.orderid
JOIN branches b ON o.branchid = b.branchid
JOIN accounts a ON o.customerid = a.customerid
JOIN areas ar ON a.areaid = ar.areaid
JOIN cylinders c ON l.serialno = c.serialno
JOIN products p ON c.productid = p.productid
WHERE o.orderdate BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'
