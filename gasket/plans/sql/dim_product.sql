SELECT productid, producttype, productcategory FROM products
