-- Customers by how many pets they have.
WITH {warehouse}
SELECT pets, COUNT(*) AS customers
FROM (SELECT c.customer_id, CAST(COUNT(p.pet_id) AS BIGINT) AS pets
      FROM dim_customer c LEFT JOIN dim_pet p USING (customer_id) GROUP BY c.customer_id)
GROUP BY pets ORDER BY pets
