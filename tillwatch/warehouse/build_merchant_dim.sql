SELECT row_number() OVER (ORDER BY merchant_id::VARCHAR) AS comercio_key,
       merchant_id::VARCHAR AS merchant_id, merchant_name AS nombre_comercio,
       merchant_location AS ubicacion
FROM merchants
