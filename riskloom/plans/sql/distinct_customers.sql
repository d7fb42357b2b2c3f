-- Exact number of distinct non-null customers.
SELECT count(DISTINCT CustomerId)::BIGINT AS n_customers FROM transactions
