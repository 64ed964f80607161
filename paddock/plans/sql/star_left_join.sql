SELECT r.result_id, r.driver_id, r.constructor_id, d.full_name AS driver_name, k.constructor_name
FROM stg_results r
LEFT JOIN stg_drivers d ON r.driver_id = d.driver_id
LEFT JOIN stg_constructors k ON r.constructor_id = k.constructor_id
