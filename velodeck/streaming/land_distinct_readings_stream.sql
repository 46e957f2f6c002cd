-- Each distinct reading once.
SELECT DISTINCT number, contract_name, name, address, banking, bonus, bike_stands, available_bike_stands,
       available_bikes, status, last_update, position
FROM station_readings
