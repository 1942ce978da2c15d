-- Per driver and delivery month: deliveries, returns, not yet picked up, mean days out.
SELECT CAST(year(d.deliverydate) * 100 + month(d.deliverydate) AS INTEGER) AS month, d.driverid, r.drivername,
       COUNT(*) AS delivered, COUNT(*) FILTER (WHERE d.pickupdate IS NOT NULL) AS returned,
       COUNT(*) FILTER (WHERE d.pickupdate IS NULL) AS open_deliveries,
       AVG(CASE WHEN d.pickupdate IS NOT NULL THEN date_diff('day', d.deliverydate, d.pickupdate) END) AS avg_days_out
FROM deliveries d LEFT JOIN drivers r ON d.driverid = r.driverid
WHERE d.driverid IS NOT NULL AND d.deliverydate IS NOT NULL
GROUP BY 1, 2, 3 ORDER BY month, driverid
