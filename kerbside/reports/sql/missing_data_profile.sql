-- Missing values per column of the readings.
SELECT count(*) AS total_rows,
       count(*) - count(nullif(nullif(route_tag, 'None'), 'nan')) AS route_tag_na,
       count(*) - count(predictable) AS predictable_na,
       count(*) - count(heading) AS heading_na,
       count(*) - count(speed_kmhr) AS speed_kmhr_na,
       count(*) - count(nullif(lat, 'NaN'::DOUBLE)) AS lat_na,
       count(*) - count(nullif(lon, 'NaN'::DOUBLE)) AS lon_na,
       count(*) - count(nullif(nullif(id, 'None'), 'nan')) AS id_na,
       count(*) - count(nullif(nullif(agency_tag, 'None'), 'nan')) AS agency_tag_na,
       count(*) - count(read_time) AS read_time_na
FROM vehicle_locations
