-- Count, mean, sample standard deviation, min, interpolated quartiles and
-- max of last month's sales and logistics measures.
WITH s AS (SELECT * FROM {{gold_sales_month}} g), l AS (SELECT * FROM {{gold_logistics_month}} g),
v AS (
  SELECT 'revenue' AS measure, 1 AS pos, CAST(revenue AS DOUBLE) AS x FROM s
  UNION ALL SELECT 'quantity', 2, CAST(quantity AS DOUBLE) FROM s
  UNION ALL SELECT 'deliveryquantity', 3, CAST(deliveryquantity AS DOUBLE) FROM l
  UNION ALL SELECT 'pickupquantity', 4, CAST(pickupquantity AS DOUBLE) FROM l)
SELECT measure, COUNT(x) AS count, AVG(x) AS mean, STDDEV_SAMP(x) AS std, MIN(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
       MAX(x) AS max
FROM v GROUP BY measure, pos ORDER BY pos
