-- Document numbers first seen in parsed order files, with the type of the
-- first file (by file name) that carries each number.
WITH f AS (SELECT file_name, json_extract_string(obj, '$.DocumentReferenceNumber') AS num,
                  json_extract_string(obj, '$.DocumentReferenceType') AS typ
           FROM {{_feed_files}} x WHERE feed = 'Orders' AND obj IS NOT NULL)
SELECT num AS documentreferencenumber, arg_min(typ, file_name) AS documentreferencetype
FROM f
WHERE length(num) > 0 AND num NOT IN (SELECT documentreferencenumber FROM cylinder_orders)
GROUP BY num
