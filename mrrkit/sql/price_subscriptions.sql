-- Catalogue price and price x max(1, seats) per customer.
SELECT c.customer_id, c.plan, c.seats, p.price, CAST(p.price * greatest(1, c.seats) AS BIGINT) AS mrr
FROM (SELECT DISTINCT customer_id, plan, seats FROM customers) c
JOIN plans p ON p.plan = c.plan
