SELECT * FROM {{fact_sales}} f
ORDER BY dateid, customerid, branchid, paymentid, areaid, productid, cylindertypeid LIMIT 5
