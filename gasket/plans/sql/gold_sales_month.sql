-- December 2025 rows of the sales fact.
SELECT * FROM {{fact_sales}} f WHERE dateid BETWEEN 20251201 AND 20251231
