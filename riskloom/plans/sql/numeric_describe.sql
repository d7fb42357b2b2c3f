-- Count, mean, sample std, min, linear quartiles and max of each numeric column.
WITH t AS (SELECT * REPLACE (CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS Amount) FROM transactions)
SELECT 'CountryCode' AS "column", count(CountryCode)::BIGINT AS count, avg(CountryCode)::DOUBLE AS mean,
       stddev_samp(CountryCode)::DOUBLE AS std, min(CountryCode)::DOUBLE AS min,
       quantile_cont(CountryCode, 0.25)::DOUBLE AS q25, quantile_cont(CountryCode, 0.5)::DOUBLE AS q50,
       quantile_cont(CountryCode, 0.75)::DOUBLE AS q75, max(CountryCode)::DOUBLE AS max FROM t
UNION ALL SELECT 'Amount' AS "column", count(Amount)::BIGINT AS count, avg(Amount)::DOUBLE AS mean,
       stddev_samp(Amount)::DOUBLE AS std, min(Amount)::DOUBLE AS min,
       quantile_cont(Amount, 0.25)::DOUBLE AS q25, quantile_cont(Amount, 0.5)::DOUBLE AS q50,
       quantile_cont(Amount, 0.75)::DOUBLE AS q75, max(Amount)::DOUBLE AS max FROM t
UNION ALL SELECT 'Value' AS "column", count(Value)::BIGINT AS count, avg(Value)::DOUBLE AS mean,
       stddev_samp(Value)::DOUBLE AS std, min(Value)::DOUBLE AS min,
       quantile_cont(Value, 0.25)::DOUBLE AS q25, quantile_cont(Value, 0.5)::DOUBLE AS q50,
       quantile_cont(Value, 0.75)::DOUBLE AS q75, max(Value)::DOUBLE AS max FROM t
UNION ALL SELECT 'PricingStrategy' AS "column", count(PricingStrategy)::BIGINT AS count, avg(PricingStrategy)::DOUBLE AS mean,
       stddev_samp(PricingStrategy)::DOUBLE AS std, min(PricingStrategy)::DOUBLE AS min,
       quantile_cont(PricingStrategy, 0.25)::DOUBLE AS q25, quantile_cont(PricingStrategy, 0.5)::DOUBLE AS q50,
       quantile_cont(PricingStrategy, 0.75)::DOUBLE AS q75, max(PricingStrategy)::DOUBLE AS max FROM t
UNION ALL SELECT 'FraudResult' AS "column", count(FraudResult)::BIGINT AS count, avg(FraudResult)::DOUBLE AS mean,
       stddev_samp(FraudResult)::DOUBLE AS std, min(FraudResult)::DOUBLE AS min,
       quantile_cont(FraudResult, 0.25)::DOUBLE AS q25, quantile_cont(FraudResult, 0.5)::DOUBLE AS q50,
       quantile_cont(FraudResult, 0.75)::DOUBLE AS q75, max(FraudResult)::DOUBLE AS max FROM t
