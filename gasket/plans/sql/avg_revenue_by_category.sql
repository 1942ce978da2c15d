SELECT productcategory, AVG(CAST(revenue AS DOUBLE)) AS avg_revenue
FROM {{sales_product_join}} s WHERE productcategory IS NOT NULL
GROUP BY productcategory ORDER BY avg_revenue, productcategory
