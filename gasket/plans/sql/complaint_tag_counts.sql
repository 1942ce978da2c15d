WITH t AS (SELECT SerialNo, unnest(ChiefComplaints) AS tag FROM {{_complaint_items}} i
           WHERE ChiefComplaints IS NOT NULL)
SELECT tag, COUNT(*) AS complaints, COUNT(DISTINCT SerialNo) AS cylinders
FROM t GROUP BY tag ORDER BY complaints DESC, tag
