-- high_water_mark
SELECT timezone('UTC', max(package_uploaded_at)) AS last_uploaded_at FROM served_packages
