-- Every observation with its UTC collection date.
SELECT *, make_timestamp(collected_at * 1000000)::DATE AS collection_date FROM station_readings
