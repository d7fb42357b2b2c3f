-- Rows per customer, any sign.
SELECT CustomerId, count(*)::BIGINT AS n FROM transactions WHERE CustomerId IS NOT NULL GROUP BY CustomerId
