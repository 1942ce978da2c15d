-- Current feed files: latest write per key, file name, body text without a
-- leading byte-order mark or surrounding space, and the parsed object (NULL
-- unless the text is one JSON object).
WITH feed_rows AS (
  SELECT object_key, last_modified, body,
         CASE WHEN regexp_matches(object_key, '^sensitive/Customer/[^/]+$') THEN 'Customer'
              WHEN regexp_matches(object_key, '^landing/Orders/[^/]+$') THEN 'Orders'
              WHEN regexp_matches(object_key, '^landing/Logistics/[^/]+$') THEN 'Logistics'
              WHEN regexp_matches(object_key, '^landing/CustomerComplaint/[^/]+$') THEN 'CustomerComplaint'
              WHEN regexp_matches(object_key, '^landing/CustomerResolution/[^/]+$') THEN 'CustomerResolution'
         END AS feed
  FROM landing_files),
latest AS (
  SELECT object_key, feed, max(last_modified) AS last_modified, arg_max(body, last_modified) AS body
  FROM feed_rows WHERE feed IS NOT NULL GROUP BY object_key, feed),
cleaned AS (
  SELECT *, regexp_replace(regexp_replace(body, '^[\x{FEFF}\s]+', ''), '\s+$', '') AS text FROM latest)
SELECT object_key, feed, regexp_extract(object_key, '[^/]+$') AS file_name, last_modified,
       CASE WHEN json_type(TRY_CAST(text AS JSON)) = 'OBJECT' THEN TRY_CAST(text AS JSON) END AS obj
FROM cleaned
