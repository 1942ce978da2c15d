SELECT CAST(strftime(day, '%Y%m%d') AS INTEGER) AS dateid, CAST(day AS DATE) AS date
FROM (SELECT unnest(generate_series(least(min(orderdate), DATE '2026-01-15'), greatest(max(orderdate), DATE '2026-01-15'),
                                    INTERVAL 1 DAY)) AS day FROM cylinder_orders)
