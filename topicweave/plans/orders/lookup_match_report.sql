SELECT order_version,
       CASE WHEN found AND o.order_id IS NOT NULL AND order_version IS NOT NULL THEN 'matched'
            WHEN found THEN 'matched_on_null'
            WHEN o.order_id IN (SELECT order_id FROM vehicles) THEN 'other_version'
            ELSE 'no_vehicle' END AS outcome,
       count(*) AS n_owners
FROM owners o LEFT JOIN (SELECT DISTINCT order_id, car_version, true AS found FROM vehicles) v
  ON o.order_id IS NOT DISTINCT FROM v.order_id AND order_version IS NOT DISTINCT FROM car_version
GROUP BY 1, 2
