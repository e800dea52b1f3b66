SELECT order_id, car_version, min(vehicle_name) AS vehicle_name, count(*) AS n_rows
FROM vehicles
GROUP BY order_id, car_version
