-- Available and unavailable cylinders per product and type, dated 2026-01-15.
SELECT CAST(20260115 AS INTEGER) AS dateid, productid, cylindertypeid,
       COUNT(*) FILTER (WHERE cylinderstatus = 'Available') AS availablequantity,
       COUNT(*) FILTER (WHERE cylinderstatus = 'Unavailable') AS unavailablequantity
FROM cylinders
GROUP BY productid, cylindertypeid
