WITH kept AS (
    SELECT order_id, car_version, min(vehicle_name) AS vehicle_name
    FROM vehicles GROUP BY order_id, car_version
)
SELECT o.*, v.order_id IS NOT NULL AS is_matched, vehicle_name
FROM owners o LEFT JOIN kept v ON o.order_id = v.order_id AND order_version = car_version
