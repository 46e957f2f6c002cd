-- Each station name with the label after its number prefix.
SELECT DISTINCT number, name,
       CASE WHEN name IS NULL THEN 'INCONNU'
            WHEN contains(name, ' - ') THEN substr(name, strpos(name, ' - ') + 3)
            ELSE name END AS label
FROM station_readings
WHERE number IS NOT NULL
