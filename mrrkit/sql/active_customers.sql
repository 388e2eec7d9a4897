-- Customers who have not churned, one row each.
SELECT DISTINCT * FROM customers WHERE churned = 0
