SELECT SerialNo, ComplaintID, source_file, CustomerName, Date, Time, ChiefComplaints, CustomerReviews
FROM {{_complaint_numbered}} n
