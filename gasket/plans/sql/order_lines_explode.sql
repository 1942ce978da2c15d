-- One row per entry of each parsed order file's price object, with the price
-- typed when it is digits with at most two decimals.
WITH f AS (SELECT object_key, obj -> '$.Prices' AS prices
           FROM {{_feed_files}} x
           WHERE feed = 'Orders' AND obj IS NOT NULL AND json_type(obj -> '$.Prices') = 'OBJECT'),
e AS (SELECT object_key, prices, unnest(json_keys(prices)) AS serialno FROM f)
SELECT object_key, serialno, json_extract_string(prices, '$."' || serialno || '"') AS price_text,
       CASE WHEN regexp_matches(json_extract_string(prices, '$."' || serialno || '"'), '^[0-9]+(\.[0-9]{0,2})?$')
            THEN TRY_CAST(json_extract_string(prices, '$."' || serialno || '"') AS DECIMAL(12, 2)) END AS price
FROM e
