SELECT owner_name, age, order_version, o.order_id AS owner_order_id,
       vehicle_name, car_version, v.order_id AS vehicle_order_id
FROM owners o JOIN vehicles v ON o.order_id = v.order_id
