SELECT 'person' AS kind, 'HELLO : ' || coalesce(name_person, 'null') AS record_text
FROM persons
UNION ALL
SELECT 'owner', printf($$Person{name='%s', age=%s, version=%s, orderId='%s'}$$,
                       owner_name, age, order_version, order_id)
FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, 'null') FROM owners)
UNION ALL
SELECT 'vehicle', printf($$Vehicle{vehicleName='%s', carVersion=%s, orderId='%s'}$$,
                         vehicle_name, car_version, order_id)
FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, 'null') FROM vehicles)
