-- Type, non-null count (NaN as missing) and row count of every column.
WITH t AS (SELECT * REPLACE (CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS Amount) FROM transactions),
a AS (SELECT count(*)::BIGINT AS n, count(TransactionId)::BIGINT AS c0, count(BatchId)::BIGINT AS c1, count(AccountId)::BIGINT AS c2, count(SubscriptionId)::BIGINT AS c3, count(CustomerId)::BIGINT AS c4, count(CurrencyCode)::BIGINT AS c5, count(CountryCode)::BIGINT AS c6, count(ProviderId)::BIGINT AS c7, count(ProductId)::BIGINT AS c8, count(ProductCategory)::BIGINT AS c9, count(ChannelId)::BIGINT AS c10, count(Amount)::BIGINT AS c11, count(Value)::BIGINT AS c12, count(TransactionStartTime)::BIGINT AS c13, count(PricingStrategy)::BIGINT AS c14, count(FraudResult)::BIGINT AS c15 FROM t)
SELECT 'TransactionId' AS "column", 'string' AS type, c0 AS non_null, n AS "rows" FROM a
UNION ALL SELECT 'BatchId' AS "column", 'string' AS type, c1 AS non_null, n AS "rows" FROM a
UNION ALL SELECT 'AccountId' AS "column", 'string' AS type, c2 AS non_null, n AS "rows" FROM a
UNION ALL SELECT 'SubscriptionId' AS "column", 'string' AS type, c3 AS non_null, n AS "rows" FROM a
UNION ALL SELECT 'CustomerId' AS "column", 'string' AS type, c4 AS non_null, n AS "rows" FROM a
UNION ALL SELECT 'CurrencyCode' AS "column", 'string' AS type, c5 AS non_null, n AS "rows" FROM a
UNION ALL SELECT 'CountryCode' AS "column", 'int' AS type, c6 AS non_null, n AS "rows" FROM a
UNION ALL SELECT 'ProviderId' AS "column", 'string' AS type, c7 AS non_null, n AS "rows" FROM a
UNION ALL SELECT 'ProductId' AS "column", 'string' AS type, c8 AS non_null, n AS "rows" FROM a
UNION ALL SELECT 'ProductCategory' AS "column", 'string' AS type, c9 AS non_null, n AS "rows" FROM a
UNION ALL SELECT 'ChannelId' AS "column", 'string' AS type, c10 AS non_null, n AS "rows" FROM a
UNION ALL SELECT 'Amount' AS "column", 'double' AS type, c11 AS non_null, n AS "rows" FROM a
UNION ALL SELECT 'Value' AS "column", 'bigint' AS type, c12 AS non_null, n AS "rows" FROM a
UNION ALL SELECT 'TransactionStartTime' AS "column", 'timestamp' AS type, c13 AS non_null, n AS "rows" FROM a
UNION ALL SELECT 'PricingStrategy' AS "column", 'int' AS type, c14 AS non_null, n AS "rows" FROM a
UNION ALL SELECT 'FraudResult' AS "column", 'int' AS type, c15 AS non_null, n AS "rows" FROM a
