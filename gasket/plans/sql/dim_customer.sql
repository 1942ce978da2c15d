-- Customers with a known salesperson, with that salesperson's name.
SELECT a.customerid, a.customername, a.customertype, s.salespersonname
FROM accounts a JOIN salespeople s ON a.salespersonid = s.salespersonid
