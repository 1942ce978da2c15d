-- December 2025 rows of the logistics fact.
SELECT * FROM {{fact_logistics}} f WHERE dateid BETWEEN 20251201 AND 20251231
