SELECT SerialNo, ComplaintID, CASE WHEN resolved THEN IsReplaced END AS IsReplaced,
       CASE WHEN resolved THEN MaintenanceComments END AS MaintenanceComments, stub
FROM {{_complaint_items}} i
