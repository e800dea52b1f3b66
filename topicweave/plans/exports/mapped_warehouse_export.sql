SELECT unnest(['avro', 'parquet']) AS export_format,
       order_id AS id, age, owner_name AS nameperson, order_version AS version_number
FROM owners
WHERE COLUMNS(*) IS NOT NULL
