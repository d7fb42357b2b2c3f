-- Rows per (customer, exact category value); nulls counted nowhere.
SELECT CustomerId, ProductCategory, count(*)::BIGINT AS n
FROM transactions
WHERE CustomerId IS NOT NULL AND ProductCategory IS NOT NULL
GROUP BY CustomerId, ProductCategory
