-- First five rows by time (nulls last), then id, then amount (nulls last).
SELECT row_number() OVER (ORDER BY TransactionStartTime ASC NULLS LAST, TransactionId ASC NULLS LAST,
                                   Amount ASC NULLS LAST)::INTEGER AS row_no, TransactionId, BatchId, AccountId, SubscriptionId, CustomerId, CurrencyCode, CountryCode, ProviderId, ProductId, ProductCategory, ChannelId, Amount, Value, TransactionStartTime, PricingStrategy, FraudResult
FROM (SELECT * FROM transactions
      ORDER BY TransactionStartTime ASC NULLS LAST, TransactionId ASC NULLS LAST, Amount ASC NULLS LAST LIMIT 5)
