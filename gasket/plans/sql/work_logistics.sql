-- December 2025 deliveries with the driver's restriction number.
SELECT d.logisticsid, d.driverid, d.deliverydate, d.pickupdate, r.restrictionno
FROM deliveries d JOIN drivers r ON d.driverid = r.driverid
WHERE d.deliverydate BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'
