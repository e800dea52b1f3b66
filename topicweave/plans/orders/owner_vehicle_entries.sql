WITH kept AS (
    SELECT order_id, car_version,
           printf($$Vehicle{vehicleName='%s', carVersion=%s, orderId='%s'}$$,
                  coalesce(min(vehicle_name), 'null'), coalesce(car_version::VARCHAR, 'null'),
                  coalesce(order_id, 'null')) AS vehicle_text
    FROM vehicles GROUP BY order_id, car_version
), shown AS (
    SELECT *, coalesce(COLUMNS(*)::VARCHAR, 'null') AS "shown_\0" FROM owners
)
SELECT o.order_id, order_version,
       printf('*************OrderID : %s Version : %s ', shown_order_id, shown_order_version)
       || chr(10)
       || printf($$ Person : Person{name='%s', age=%s, version=%s, orderId='%s'}$$,
                 shown_owner_name, shown_age, shown_order_version, shown_order_id)
       || chr(10) || 'vehicle : ' || coalesce(vehicle_text, 'null') AS line
FROM shown o LEFT JOIN kept v
  ON o.order_id IS NOT DISTINCT FROM v.order_id AND order_version IS NOT DISTINCT FROM car_version
