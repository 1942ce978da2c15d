-- Typed id, driver id and dates of each parsed logistics file.
WITH f AS (SELECT object_key, json_extract_string(obj, '$.LogisticsID') AS lid,
                  json_extract_string(obj, '$.DriverName') AS driver,
                  json_extract_string(obj, '$.DeliveryDate') AS delivered,
                  json_extract_string(obj, '$.PickUpDate') AS picked
           FROM {{_feed_files}} x WHERE feed = 'Logistics' AND obj IS NOT NULL)
SELECT f.object_key,
       CASE WHEN regexp_matches(lid, '^-?[0-9]+$') THEN TRY_CAST(lid AS BIGINT) END AS logisticsid,
       d.driverid,
       CASE WHEN regexp_matches(delivered, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(delivered AS DATE) END
         AS deliverydate,
       CASE WHEN regexp_matches(picked, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(picked AS DATE) END
         AS pickupdate
FROM f LEFT JOIN drivers d ON d.drivername = f.driver
