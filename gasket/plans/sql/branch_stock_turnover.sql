WITH trips AS {{_trips}},
waits AS (
  SELECT p.branchid, min(n.deliverydate) - p.pickupdate AS days
  FROM trips p LEFT JOIN trips n ON n.serialno = p.serialno AND n.orderid <> p.orderid AND n.deliverydate >= p.pickupdate
  WHERE p.pickupdate IS NOT NULL
  GROUP BY p.serialno, p.orderid, p.branchid, p.pickupdate)
SELECT b.branchid, b.branchname, count(w.branchid) AS pickups, count(w.days) AS redelivered, avg(w.days) AS mean_days
FROM branches b LEFT JOIN waits w USING (branchid) GROUP BY b.branchid, b.branchname
