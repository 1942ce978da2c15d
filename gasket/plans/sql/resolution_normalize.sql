-- Typed resolution records of parsed resolution files.
WITH f AS (SELECT file_name, obj, json_extract_string(obj, '$.ComplaintID') AS cid
           FROM {{_feed_files}} x WHERE feed = 'CustomerResolution' AND obj IS NOT NULL)
SELECT file_name AS source_file, json_extract_string(obj, '$.SerialNo') AS SerialNo,
       CASE WHEN regexp_matches(cid, '^-?[0-9]+$') THEN TRY_CAST(cid AS BIGINT) END AS ComplaintID,
       coalesce(json_extract_string(obj, '$.ForReplacement') = 'Yes', false) AS IsReplaced,
       json_extract_string(obj, '$.ResComment') AS MaintenanceComments
FROM f
