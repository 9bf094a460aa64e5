-- Pets per pet type and breed.
WITH {warehouse}
SELECT t.type_name, b.breed_name, COUNT(*) AS pets
FROM dim_pet p JOIN dim_pet_type t USING (type_id) JOIN dim_pet_breed b USING (breed_id)
GROUP BY t.type_name, b.breed_name
ORDER BY pets DESC, t.type_name, b.breed_name
