-- The tracer lookup as stored.
SELECT CAST(product_code AS VARCHAR) AS product_code, CAST(health_program AS VARCHAR) AS health_program
FROM tracer_products
