-- December 2025 rows of the snapshot taken on 2026-01-15: none.
SELECT * FROM {{fact_inventory}} f WHERE dateid BETWEEN 20251201 AND 20251231
