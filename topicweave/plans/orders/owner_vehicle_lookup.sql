WITH kept AS (
    SELECT order_id, car_version, min(vehicle_name) AS vehicle_name, true AS found
    FROM vehicles GROUP BY order_id, car_version
), looked_up AS (
    SELECT o.*, found IS NOT NULL AS is_matched, vehicle_name,
           coalesce(o.order_id, 'null') AS shown_id,
           coalesce(order_version::VARCHAR, 'null') AS shown_version
    FROM owners o LEFT JOIN kept v
      ON o.order_id IS NOT DISTINCT FROM v.order_id
     AND order_version IS NOT DISTINCT FROM car_version
)
SELECT owner_name, age, order_version, order_id, is_matched, vehicle_name,
       printf('*************OrderID : %s Version : %s', shown_id, shown_version) AS header_text,
       printf($$Person{name='%s', age=%s, version=%s, orderId='%s'}$$,
              coalesce(owner_name, 'null'), coalesce(age::VARCHAR, 'null'), shown_version, shown_id)
           AS owner_text,
       CASE WHEN is_matched
            THEN printf($$Vehicle{vehicleName='%s', carVersion=%s, orderId='%s'}$$,
                        coalesce(vehicle_name, 'null'), shown_version, shown_id)
            ELSE 'null' END AS vehicle_text
FROM looked_up
