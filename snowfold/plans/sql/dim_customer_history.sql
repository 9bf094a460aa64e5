-- Every version of each buyer's attributes, with the records that start and end it.
WITH seen AS (
    SELECT customer_email AS email, file_no, line_no,
           {'first': customer_first_name, 'last': customer_last_name, 'age': CAST(NULLIF(customer_age, '') AS INT),
            'country': NULLIF(customer_country, ''), 'postal': NULLIF(customer_postal_code, '')} AS variant
    FROM mock_records WHERE customer_email <> ''
),
compared AS (
    SELECT *, variant IS DISTINCT FROM LAG(variant) OVER (PARTITION BY email ORDER BY file_no, line_no) AS starts FROM seen
)
SELECT email, CAST(ROW_NUMBER() OVER versions AS INT) AS version, variant['first'] AS first_name, variant['last'] AS last_name,
       variant['age'] AS age, variant['country'] AS country, variant['postal'] AS postal_code,
       file_no AS from_file_no, line_no AS from_line_no,
       LEAD(file_no) OVER versions AS to_file_no, LEAD(line_no) OVER versions AS to_line_no
FROM compared WHERE starts
WINDOW versions AS (PARTITION BY email ORDER BY file_no, line_no)
