-- Rows usable for customer features, with UTC hour, month and weekday name.
SELECT TransactionId, BatchId, AccountId, SubscriptionId, CustomerId, CurrencyCode, CountryCode, ProviderId, ProductId, ProductCategory, ChannelId, Amount, Value, TransactionStartTime, PricingStrategy, FraudResult,
       ((epoch_us(TransactionStartTime) % 86400000000) // 3600000000)::INTEGER AS TransactionHour, month((DATE '1970-01-01' + (epoch_us(TransactionStartTime) // 86400000000)::INTEGER))::INTEGER AS TransactionMonth, dayname((DATE '1970-01-01' + (epoch_us(TransactionStartTime) // 86400000000)::INTEGER)) AS TransactionDay
FROM transactions
WHERE CustomerId IS NOT NULL AND TransactionStartTime IS NOT NULL AND Amount IS NOT NULL AND NOT isnan(Amount)
