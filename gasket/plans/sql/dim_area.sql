SELECT areaid, region, province, city, barangay FROM areas
