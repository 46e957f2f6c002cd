-- Distinct readings of station 2010, newest first.
SELECT DISTINCT number, name, available_bikes, available_bike_stands,
       strftime(make_timestamp((last_update // 1000) * 1000000), '%Y-%m-%d %H:%M:%S') AS derniere_maj
FROM station_readings
WHERE number = 2010
ORDER BY derniere_maj DESC NULLS LAST, available_bikes ASC NULLS LAST,
         available_bike_stands ASC NULLS LAST, name ASC NULLS LAST
