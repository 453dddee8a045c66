SELECT * FROM customer_supplier
