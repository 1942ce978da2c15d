-- Branch, customer and payment ids of each parsed order file, by exact names.
WITH f AS (SELECT * FROM {{_feed_files}} x WHERE feed = 'Orders' AND obj IS NOT NULL)
SELECT f.object_key, b.branchid, c.customerid, p.paymentid,
       (b.branchid IS NOT NULL AND c.customerid IS NOT NULL AND p.paymentid IS NOT NULL) AS resolved
FROM f
LEFT JOIN branches b ON b.branchname = json_extract_string(f.obj, '$.BranchName')
LEFT JOIN accounts c ON c.customername = json_extract_string(f.obj, '$.OrderName')
LEFT JOIN payment_methods p ON p.paymenttype = json_extract_string(f.obj, '$.PaymentType')
