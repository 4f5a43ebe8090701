-- uses: silver_side_sources
SELECT try_cast(payload ->> 'price_date' AS DATE) AS price_date, payload ->> 'region' AS region,
       try_cast((payload -> 'price_per_litre')::VARCHAR AS DOUBLE) AS price_per_litre,
       payload ->> 'currency' AS currency
FROM silver_side_sources
WHERE dataset = 'fuel' AND region IS NOT NULL AND price_date IS NOT NULL
  AND regexp_full_match(payload ->> 'price_date', '\d{4}-\d\d-\d\d')
