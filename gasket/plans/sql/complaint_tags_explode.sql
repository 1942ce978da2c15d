-- One row per tag; an item with no tags (NULL or empty) gives one NULL tag.
SELECT SerialNo, ComplaintID,
       unnest(CASE WHEN len(ChiefComplaints) > 0 THEN ChiefComplaints ELSE [NULL::VARCHAR] END) AS tag,
       CustomerName, Date
FROM {{_complaint_items}} i
