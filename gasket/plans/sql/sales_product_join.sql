SELECT f.*, p.producttype, p.productcategory
FROM {{fact_sales}} f JOIN products p ON f.productid = p.productid
