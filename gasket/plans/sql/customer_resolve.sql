-- Area and salesperson ids of each parsed customer registration, by exact names.
WITH f AS (SELECT * FROM {{_feed_files}} x WHERE feed = 'Customer' AND obj IS NOT NULL)
SELECT f.object_key, a.areaid, s.salespersonid, (a.areaid IS NULL OR s.salespersonid IS NULL) AS rejected
FROM f
LEFT JOIN areas a ON a.region = json_extract_string(f.obj, '$.AreaRegion')
  AND a.province = json_extract_string(f.obj, '$.AreaProvince')
  AND a.city = json_extract_string(f.obj, '$.AreaCity')
  AND a.barangay = json_extract_string(f.obj, '$.AreaBarangay')
LEFT JOIN salespeople s ON s.salespersonname = json_extract_string(f.obj, '$.SalesPersonName')
