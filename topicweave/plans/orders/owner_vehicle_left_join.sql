SELECT o.*, found IS NOT NULL AS is_matched, vehicle_name
FROM owners o LEFT JOIN (SELECT *, true AS found FROM vehicles) v
  ON o.order_id IS NOT DISTINCT FROM v.order_id AND order_version IS NOT DISTINCT FROM car_version
