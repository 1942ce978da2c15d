-- Revenue of 2025 and 2024 by the customer's own region, province and city, with subtotals; unknown places in the total only.
WITH sold AS (SELECT f.customerid, f.dateid // 10000 AS year, f.revenue, a.region, a.province, a.city
              FROM {{fact_sales}} f LEFT JOIN accounts c USING (customerid) LEFT JOIN areas a ON a.areaid = c.areaid
              WHERE f.dateid // 10000 IN (2024, 2025)),
levels AS (SELECT region, province, city, * EXCLUDE (region, province, city) FROM sold WHERE region IS NOT NULL
           UNION ALL SELECT region, province, NULL, * EXCLUDE (region, province, city) FROM sold WHERE region IS NOT NULL
           UNION ALL SELECT region, NULL, NULL, * EXCLUDE (region, province, city) FROM sold WHERE region IS NOT NULL),
sums AS (SELECT region, province, city, count(DISTINCT customerid) FILTER (year = 2025) AS customers,
                coalesce(sum(revenue) FILTER (year = 2025), 0) AS revenue, coalesce(sum(revenue) FILTER (year = 2024), 0) AS revenue_before
         FROM levels GROUP BY region, province, city
         UNION ALL
         SELECT NULL, NULL, NULL, count(DISTINCT customerid) FILTER (year = 2025), coalesce(sum(revenue) FILTER (year = 2025), 0),
                coalesce(sum(revenue) FILTER (year = 2024), 0) FROM sold)
SELECT *, CASE WHEN revenue_before <> 0 THEN CAST(revenue AS DOUBLE) / CAST(revenue_before AS DOUBLE) - 1 END AS growth FROM sums
