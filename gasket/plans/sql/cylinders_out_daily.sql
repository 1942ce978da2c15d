WITH out AS (
  SELECT DISTINCT c.productid, c.cylindertypeid, c.serialno, CAST(day AS DATE) AS day
  FROM (SELECT serialno, unnest(generate_series(greatest(deliverydate, DATE '2022-01-01'),
                                                least(coalesce(pickupdate, DATE '9999-01-01') - 1, DATE '2025-12-31'),
                                                INTERVAL 1 DAY)) AS day
        FROM {{_trips}} WHERE deliverydate IS NOT NULL) JOIN cylinders c USING (serialno)),
days AS (SELECT CAST(unnest(generate_series(DATE '2022-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT CAST(strftime(d.day, '%Y%m%d') AS INTEGER) AS dateid, p.productid, p.cylindertypeid, count(o.serialno) AS outquantity
FROM days d CROSS JOIN (SELECT DISTINCT productid, cylindertypeid FROM cylinders) p
LEFT JOIN out o ON o.day = d.day AND o.productid = p.productid AND o.cylindertypeid = p.cylindertypeid
GROUP BY d.day, p.productid, p.cylindertypeid
