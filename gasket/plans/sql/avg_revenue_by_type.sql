SELECT producttype, AVG(CAST(revenue AS DOUBLE)) AS avg_revenue
FROM {{sales_product_join}} s WHERE producttype IS NOT NULL
GROUP BY producttype ORDER BY avg_revenue, producttype
