SELECT coalesce(o.order_id, v.order_id) AS order_id,
       coalesce(o.order_version, v.car_version) AS order_version,
       coalesce(o.n, 0) AS n_owners, coalesce(v.n, 0) AS n_vehicles,
       CASE WHEN v.n IS NULL THEN 'owner_only' WHEN o.n IS NULL THEN 'vehicle_only' ELSE 'both' END
           AS presence
FROM (SELECT order_id, order_version, count(*) AS n FROM owners GROUP BY ALL) o
FULL JOIN (SELECT order_id, car_version, count(*) AS n FROM vehicles GROUP BY ALL) v
  ON o.order_id IS NOT DISTINCT FROM v.order_id
 AND o.order_version IS NOT DISTINCT FROM v.car_version
