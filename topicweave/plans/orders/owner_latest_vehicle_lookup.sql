WITH newest AS (
    SELECT *, true AS found
    FROM vehicles
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY car_version DESC NULLS LAST, vehicle_name NULLS LAST) = 1
)
SELECT o.*, found IS NOT NULL AS is_matched, car_version, vehicle_name,
       coalesce(order_version < car_version, false) AS is_outdated
FROM owners o LEFT JOIN newest v ON o.order_id IS NOT DISTINCT FROM v.order_id
