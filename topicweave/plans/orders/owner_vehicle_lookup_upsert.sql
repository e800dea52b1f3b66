WITH kept AS (
    SELECT order_id, car_version, min(vehicle_name) AS vehicle_name, true AS found
    FROM vehicles GROUP BY order_id, car_version
)
SELECT o.*, found IS NOT NULL AS is_matched, vehicle_name
FROM (SELECT *, count(*) AS n_copies FROM owners GROUP BY ALL) o LEFT JOIN kept v
  ON o.order_id IS NOT DISTINCT FROM v.order_id AND order_version IS NOT DISTINCT FROM car_version
