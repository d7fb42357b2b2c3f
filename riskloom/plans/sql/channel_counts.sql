-- Rows per (customer, exact channel value); nulls counted nowhere.
SELECT CustomerId, ChannelId, count(*)::BIGINT AS n
FROM transactions
WHERE CustomerId IS NOT NULL AND ChannelId IS NOT NULL
GROUP BY CustomerId, ChannelId
