-- Complaint records of parsed complaint files with a valid minute timestamp:
-- date and time split out, tags as a distinct sorted list.
WITH f AS (
  SELECT file_name, obj, json_extract_string(obj, '$.ComplaintDateTime') AS ts_text
  FROM {{_feed_files}} x WHERE feed = 'CustomerComplaint' AND obj IS NOT NULL),
t AS (
  SELECT *, CASE WHEN regexp_matches(ts_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$')
                 THEN try_strptime(ts_text, '%Y-%m-%dT%H:%M') END AS ts
  FROM f)
SELECT file_name AS source_file,
       json_extract_string(obj, '$.ComplaintSerialNo') AS SerialNo,
       json_extract_string(obj, '$.CustomerComplaintName') AS CustomerName,
       strftime(ts, '%Y-%m-%d') AS Date, strftime(ts, '%H:%M:00') AS Time,
       json_extract_string(obj, '$.CustomerComplaintContactNumber') AS CustomerContactNumber,
       list_sort(list_distinct(string_split(json_extract_string(obj, '$.ChiefComplaint'), ', '))) AS ChiefComplaints,
       json_extract_string(obj, '$.picture') AS PictureS3Path,
       json_extract_string(obj, '$.ComplaintDetails') AS CustomerReviews
FROM t WHERE ts IS NOT NULL
