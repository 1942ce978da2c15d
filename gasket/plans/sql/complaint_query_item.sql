SELECT ComplaintID, Date, MaintenanceComments
FROM {{_complaint_items}} i WHERE SerialNo = 'KX00-0000000' ORDER BY ComplaintID
