-- The complaint table: numbered complaints, then the last resolution per key
-- applied; a resolution for an unknown key makes a stub.
WITH n AS (SELECT * FROM {{_complaint_numbered}} a),
r AS (SELECT *, row_number() OVER (PARTITION BY SerialNo, ComplaintID ORDER BY source_file DESC) AS rn
      FROM {{resolution_normalize}} b WHERE ComplaintID IS NOT NULL),
l AS (SELECT SerialNo, ComplaintID, IsReplaced, MaintenanceComments FROM r WHERE rn = 1)
SELECT CASE WHEN n.ComplaintID IS NOT NULL THEN n.SerialNo ELSE l.SerialNo END AS SerialNo,
       coalesce(n.ComplaintID, l.ComplaintID) AS ComplaintID,
       n.CustomerName, n.Date, n.Time, n.CustomerContactNumber, n.ChiefComplaints, n.PictureS3Path,
       n.CustomerReviews, l.IsReplaced, l.MaintenanceComments,
       n.ComplaintID IS NULL AS stub, l.ComplaintID IS NOT NULL AS resolved
FROM n FULL OUTER JOIN l ON n.SerialNo IS NOT DISTINCT FROM l.SerialNo AND n.ComplaintID = l.ComplaintID
