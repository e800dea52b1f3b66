WITH conflicts AS (
    SELECT order_id, car_version, count(*) AS n_rows, count(DISTINCT [vehicle_name]) AS n_names,
           min(vehicle_name) AS least_name, max(vehicle_name) AS greatest_name
    FROM vehicles
    GROUP BY order_id, car_version
    HAVING n_names > 1
)
SELECT c.*, coalesce(n, 0) AS n_owners
FROM conflicts c
LEFT JOIN (SELECT order_id, order_version, count(*) AS n FROM owners GROUP BY ALL) o
  ON c.order_id IS NOT DISTINCT FROM o.order_id AND car_version IS NOT DISTINCT FROM order_version
