-- Order lines counted and revenue summed per order date, customer, branch,
-- payment, branch area, product and cylinder type.
SELECT CAST(year(o.orderdate) * 10000 + month(o.orderdate) * 100 + day(o.orderdate) AS INTEGER) AS dateid,
       o.customerid, o.branchid, o.paymentid, b.areaid, c.productid, c.cylindertypeid,
       COUNT(*) AS quantity, CAST(SUM(l.price) AS DECIMAL(22, 2)) AS revenue
FROM order_lines l
JOIN cylinder_orders o ON l.orderid = o.orderid
JOIN branches b ON o.branchid = b.branchid
JOIN cylinders c ON l.serialno = c.serialno
GROUP BY 1, 2, 3, 4, 5, 6, 7
