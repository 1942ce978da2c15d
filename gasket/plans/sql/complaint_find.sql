SELECT SerialNo, ComplaintID, CustomerName, Date, Time, CustomerContactNumber, ChiefComplaints,
       PictureS3Path, CustomerReviews, IsReplaced, MaintenanceComments
FROM {{_complaint_items}} i WHERE SerialNo = 'KX00-0000000' AND ComplaintID = 2
