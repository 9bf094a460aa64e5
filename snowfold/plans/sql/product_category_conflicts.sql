-- Products whose records name more than one category pair.
SELECT product_name, brand, COUNT(*) AS pairs
FROM (SELECT DISTINCT product_name, NULLIF(product_brand, '') AS brand, product_category,
             NULLIF(pet_category, '') AS pet_category
      FROM mock_records
      WHERE product_name IS NOT NULL AND product_name <> '' AND product_category IS NOT NULL AND product_category <> '')
GROUP BY product_name, brand
HAVING COUNT(*) > 1
