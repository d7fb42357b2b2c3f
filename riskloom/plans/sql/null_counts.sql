-- Missing values (NULL or NaN) per column.
WITH t AS (SELECT * REPLACE (CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS Amount) FROM transactions),
a AS (SELECT count(*) FILTER (WHERE TransactionId IS NULL)::BIGINT AS m0, count(*) FILTER (WHERE BatchId IS NULL)::BIGINT AS m1, count(*) FILTER (WHERE AccountId IS NULL)::BIGINT AS m2, count(*) FILTER (WHERE SubscriptionId IS NULL)::BIGINT AS m3, count(*) FILTER (WHERE CustomerId IS NULL)::BIGINT AS m4, count(*) FILTER (WHERE CurrencyCode IS NULL)::BIGINT AS m5, count(*) FILTER (WHERE CountryCode IS NULL)::BIGINT AS m6, count(*) FILTER (WHERE ProviderId IS NULL)::BIGINT AS m7, count(*) FILTER (WHERE ProductId IS NULL)::BIGINT AS m8, count(*) FILTER (WHERE ProductCategory IS NULL)::BIGINT AS m9, count(*) FILTER (WHERE ChannelId IS NULL)::BIGINT AS m10, count(*) FILTER (WHERE Amount IS NULL)::BIGINT AS m11, count(*) FILTER (WHERE Value IS NULL)::BIGINT AS m12, count(*) FILTER (WHERE TransactionStartTime IS NULL)::BIGINT AS m13, count(*) FILTER (WHERE PricingStrategy IS NULL)::BIGINT AS m14, count(*) FILTER (WHERE FraudResult IS NULL)::BIGINT AS m15 FROM t)
SELECT 'TransactionId' AS "column", m0 AS nulls FROM a
UNION ALL SELECT 'BatchId' AS "column", m1 AS nulls FROM a
UNION ALL SELECT 'AccountId' AS "column", m2 AS nulls FROM a
UNION ALL SELECT 'SubscriptionId' AS "column", m3 AS nulls FROM a
UNION ALL SELECT 'CustomerId' AS "column", m4 AS nulls FROM a
UNION ALL SELECT 'CurrencyCode' AS "column", m5 AS nulls FROM a
UNION ALL SELECT 'CountryCode' AS "column", m6 AS nulls FROM a
UNION ALL SELECT 'ProviderId' AS "column", m7 AS nulls FROM a
UNION ALL SELECT 'ProductId' AS "column", m8 AS nulls FROM a
UNION ALL SELECT 'ProductCategory' AS "column", m9 AS nulls FROM a
UNION ALL SELECT 'ChannelId' AS "column", m10 AS nulls FROM a
UNION ALL SELECT 'Amount' AS "column", m11 AS nulls FROM a
UNION ALL SELECT 'Value' AS "column", m12 AS nulls FROM a
UNION ALL SELECT 'TransactionStartTime' AS "column", m13 AS nulls FROM a
UNION ALL SELECT 'PricingStrategy' AS "column", m14 AS nulls FROM a
UNION ALL SELECT 'FraudResult' AS "column", m15 AS nulls FROM a
