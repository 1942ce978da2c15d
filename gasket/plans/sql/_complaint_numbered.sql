-- Accepted complaints numbered 1, 2, ... per serial number in file-name order.
SELECT *, CAST(row_number() OVER (PARTITION BY SerialNo ORDER BY source_file) AS BIGINT) AS ComplaintID
FROM {{complaint_normalize}} c
