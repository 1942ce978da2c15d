WITH tried AS (
  SELECT c.SerialNo, c.ComplaintID, CAST(c.Date AS DATE) AS day, t.* EXCLUDE (serialno),
         row_number() OVER (PARTITION BY c.SerialNo, c.ComplaintID ORDER BY t.deliverydate DESC NULLS LAST, t.orderid DESC) AS nth
  FROM {{job_complaint_load}} c LEFT JOIN {{_trips}} t ON t.serialno = c.SerialNo AND t.deliverydate <= CAST(c.Date AS DATE)
  WHERE c.Date IS NOT NULL)
SELECT SerialNo, ComplaintID, orderid, customerid, branchid, driverid, deliverydate,
       CAST(day - deliverydate AS INTEGER) AS days_since_delivery,
       CASE WHEN orderid IS NOT NULL THEN coalesce(pickupdate <= day, false) END AS returned
FROM tried WHERE nth = 1
