-- uses: listed_products
SELECT * FROM listed_products
