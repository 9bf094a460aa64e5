-- The dim_customer table as the warehouse build defines it.
WITH {warehouse}
SELECT * FROM dim_customer
