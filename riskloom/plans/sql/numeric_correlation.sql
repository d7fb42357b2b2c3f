-- Pairwise-complete Pearson correlation of every ordered pair of numeric columns.
WITH t AS (SELECT * REPLACE (CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS Amount) FROM transactions)
SELECT 'CountryCode' AS a, 'CountryCode' AS b, (CASE WHEN count(*) FILTER (WHERE CountryCode IS NOT NULL AND CountryCode IS NOT NULL) >= 2 AND var_pop(CountryCode) FILTER (WHERE CountryCode IS NOT NULL AND CountryCode IS NOT NULL) > 0 AND var_pop(CountryCode) FILTER (WHERE CountryCode IS NOT NULL AND CountryCode IS NOT NULL) > 0 THEN 1.0 END)::DOUBLE AS r FROM t
UNION ALL SELECT 'CountryCode' AS a, 'Amount' AS b, (CASE WHEN count(*) FILTER (WHERE CountryCode IS NOT NULL AND Amount IS NOT NULL) >= 2 AND var_pop(CountryCode) FILTER (WHERE CountryCode IS NOT NULL AND Amount IS NOT NULL) > 0 AND var_pop(Amount) FILTER (WHERE CountryCode IS NOT NULL AND Amount IS NOT NULL) > 0 THEN corr(CountryCode, Amount) FILTER (WHERE CountryCode IS NOT NULL AND Amount IS NOT NULL) END)::DOUBLE AS r FROM t
UNION ALL SELECT 'CountryCode' AS a, 'Value' AS b, (CASE WHEN count(*) FILTER (WHERE CountryCode IS NOT NULL AND Value IS NOT NULL) >= 2 AND var_pop(CountryCode) FILTER (WHERE CountryCode IS NOT NULL AND Value IS NOT NULL) > 0 AND var_pop(Value) FILTER (WHERE CountryCode IS NOT NULL AND Value IS NOT NULL) > 0 THEN corr(CountryCode, Value) FILTER (WHERE CountryCode IS NOT NULL AND Value IS NOT NULL) END)::DOUBLE AS r FROM t
UNION ALL SELECT 'CountryCode' AS a, 'PricingStrategy' AS b, (CASE WHEN count(*) FILTER (WHERE CountryCode IS NOT NULL AND PricingStrategy IS NOT NULL) >= 2 AND var_pop(CountryCode) FILTER (WHERE CountryCode IS NOT NULL AND PricingStrategy IS NOT NULL) > 0 AND var_pop(PricingStrategy) FILTER (WHERE CountryCode IS NOT NULL AND PricingStrategy IS NOT NULL) > 0 THEN corr(CountryCode, PricingStrategy) FILTER (WHERE CountryCode IS NOT NULL AND PricingStrategy IS NOT NULL) END)::DOUBLE AS r FROM t
UNION ALL SELECT 'CountryCode' AS a, 'FraudResult' AS b, (CASE WHEN count(*) FILTER (WHERE CountryCode IS NOT NULL AND FraudResult IS NOT NULL) >= 2 AND var_pop(CountryCode) FILTER (WHERE CountryCode IS NOT NULL AND FraudResult IS NOT NULL) > 0 AND var_pop(FraudResult) FILTER (WHERE CountryCode IS NOT NULL AND FraudResult IS NOT NULL) > 0 THEN corr(CountryCode, FraudResult) FILTER (WHERE CountryCode IS NOT NULL AND FraudResult IS NOT NULL) END)::DOUBLE AS r FROM t
UNION ALL SELECT 'Amount' AS a, 'CountryCode' AS b, (CASE WHEN count(*) FILTER (WHERE Amount IS NOT NULL AND CountryCode IS NOT NULL) >= 2 AND var_pop(Amount) FILTER (WHERE Amount IS NOT NULL AND CountryCode IS NOT NULL) > 0 AND var_pop(CountryCode) FILTER (WHERE Amount IS NOT NULL AND CountryCode IS NOT NULL) > 0 THEN corr(Amount, CountryCode) FILTER (WHERE Amount IS NOT NULL AND CountryCode IS NOT NULL) END)::DOUBLE AS r FROM t
UNION ALL SELECT 'Amount' AS a, 'Amount' AS b, (CASE WHEN count(*) FILTER (WHERE Amount IS NOT NULL AND Amount IS NOT NULL) >= 2 AND var_pop(Amount) FILTER (WHERE Amount IS NOT NULL AND Amount IS NOT NULL) > 0 AND var_pop(Amount) FILTER (WHERE Amount IS NOT NULL AND Amount IS NOT NULL) > 0 THEN 1.0 END)::DOUBLE AS r FROM t
UNION ALL SELECT 'Amount' AS a, 'Value' AS b, (CASE WHEN count(*) FILTER (WHERE Amount IS NOT NULL AND Value IS NOT NULL) >= 2 AND var_pop(Amount) FILTER (WHERE Amount IS NOT NULL AND Value IS NOT NULL) > 0 AND var_pop(Value) FILTER (WHERE Amount IS NOT NULL AND Value IS NOT NULL) > 0 THEN corr(Amount, Value) FILTER (WHERE Amount IS NOT NULL AND Value IS NOT NULL) END)::DOUBLE AS r FROM t
UNION ALL SELECT 'Amount' AS a, 'PricingStrategy' AS b, (CASE WHEN count(*) FILTER (WHERE Amount IS NOT NULL AND PricingStrategy IS NOT NULL) >= 2 AND var_pop(Amount) FILTER (WHERE Amount IS NOT NULL AND PricingStrategy IS NOT NULL) > 0 AND var_pop(PricingStrategy) FILTER (WHERE Amount IS NOT NULL AND PricingStrategy IS NOT NULL) > 0 THEN corr(Amount, PricingStrategy) FILTER (WHERE Amount IS NOT NULL AND PricingStrategy IS NOT NULL) END)::DOUBLE AS r FROM t
UNION ALL SELECT 'Amount' AS a, 'FraudResult' AS b, (CASE WHEN count(*) FILTER (WHERE Amount IS NOT NULL AND FraudResult IS NOT NULL) >= 2 AND var_pop(Amount) FILTER (WHERE Amount IS NOT NULL AND FraudResult IS NOT NULL) > 0 AND var_pop(FraudResult) FILTER (WHERE Amount IS NOT NULL AND FraudResult IS NOT NULL) > 0 THEN corr(Amount, FraudResult) FILTER (WHERE Amount IS NOT NULL AND FraudResult IS NOT NULL) END)::DOUBLE AS r FROM t
UNION ALL SELECT 'Value' AS a, 'CountryCode' AS b, (CASE WHEN count(*) FILTER (WHERE Value IS NOT NULL AND CountryCode IS NOT NULL) >= 2 AND var_pop(Value) FILTER (WHERE Value IS NOT NULL AND CountryCode IS NOT NULL) > 0 AND var_pop(CountryCode) FILTER (WHERE Value IS NOT NULL AND CountryCode IS NOT NULL) > 0 THEN corr(Value, CountryCode) FILTER (WHERE Value IS NOT NULL AND CountryCode IS NOT NULL) END)::DOUBLE AS r FROM t
UNION ALL SELECT 'Value' AS a, 'Amount' AS b, (CASE WHEN count(*) FILTER (WHERE Value IS NOT NULL AND Amount IS NOT NULL) >= 2 AND var_pop(Value) FILTER (WHERE Value IS NOT NULL AND Amount IS NOT NULL) > 0 AND var_pop(Amount) FILTER (WHERE Value IS NOT NULL AND Amount IS NOT NULL) > 0 THEN corr(Value, Amount) FILTER (WHERE Value IS NOT NULL AND Amount IS NOT NULL) END)::DOUBLE AS r FROM t
UNION ALL SELECT 'Value' AS a, 'Value' AS b, (CASE WHEN count(*) FILTER (WHERE Value IS NOT NULL AND Value IS NOT NULL) >= 2 AND var_pop(Value) FILTER (WHERE Value IS NOT NULL AND Value IS NOT NULL) > 0 AND var_pop(Value) FILTER (WHERE Value IS NOT NULL AND Value IS NOT NULL) > 0 THEN 1.0 END)::DOUBLE AS r FROM t
UNION ALL SELECT 'Value' AS a, 'PricingStrategy' AS b, (CASE WHEN count(*) FILTER (WHERE Value IS NOT NULL AND PricingStrategy IS NOT NULL) >= 2 AND var_pop(Value) FILTER (WHERE Value IS NOT NULL AND PricingStrategy IS NOT NULL) > 0 AND var_pop(PricingStrategy) FILTER (WHERE Value IS NOT NULL AND PricingStrategy IS NOT NULL) > 0 THEN corr(Value, PricingStrategy) FILTER (WHERE Value IS NOT NULL AND PricingStrategy IS NOT NULL) END)::DOUBLE AS r FROM t
UNION ALL SELECT 'Value' AS a, 'FraudResult' AS b, (CASE WHEN count(*) FILTER (WHERE Value IS NOT NULL AND FraudResult IS NOT NULL) >= 2 AND var_pop(Value) FILTER (WHERE Value IS NOT NULL AND FraudResult IS NOT NULL) > 0 AND var_pop(FraudResult) FILTER (WHERE Value IS NOT NULL AND FraudResult IS NOT NULL) > 0 THEN corr(Value, FraudResult) FILTER (WHERE Value IS NOT NULL AND FraudResult IS NOT NULL) END)::DOUBLE AS r FROM t
UNION ALL SELECT 'PricingStrategy' AS a, 'CountryCode' AS b, (CASE WHEN count(*) FILTER (WHERE PricingStrategy IS NOT NULL AND CountryCode IS NOT NULL) >= 2 AND var_pop(PricingStrategy) FILTER (WHERE PricingStrategy IS NOT NULL AND CountryCode IS NOT NULL) > 0 AND var_pop(CountryCode) FILTER (WHERE PricingStrategy IS NOT NULL AND CountryCode IS NOT NULL) > 0 THEN corr(PricingStrategy, CountryCode) FILTER (WHERE PricingStrategy IS NOT NULL AND CountryCode IS NOT NULL) END)::DOUBLE AS r FROM t
UNION ALL SELECT 'PricingStrategy' AS a, 'Amount' AS b, (CASE WHEN count(*) FILTER (WHERE PricingStrategy IS NOT NULL AND Amount IS NOT NULL) >= 2 AND var_pop(PricingStrategy) FILTER (WHERE PricingStrategy IS NOT NULL AND Amount IS NOT NULL) > 0 AND var_pop(Amount) FILTER (WHERE PricingStrategy IS NOT NULL AND Amount IS NOT NULL) > 0 THEN corr(PricingStrategy, Amount) FILTER (WHERE PricingStrategy IS NOT NULL AND Amount IS NOT NULL) END)::DOUBLE AS r FROM t
UNION ALL SELECT 'PricingStrategy' AS a, 'Value' AS b, (CASE WHEN count(*) FILTER (WHERE PricingStrategy IS NOT NULL AND Value IS NOT NULL) >= 2 AND var_pop(PricingStrategy) FILTER (WHERE PricingStrategy IS NOT NULL AND Value IS NOT NULL) > 0 AND var_pop(Value) FILTER (WHERE PricingStrategy IS NOT NULL AND Value IS NOT NULL) > 0 THEN corr(PricingStrategy, Value) FILTER (WHERE PricingStrategy IS NOT NULL AND Value IS NOT NULL) END)::DOUBLE AS r FROM t
UNION ALL SELECT 'PricingStrategy' AS a, 'PricingStrategy' AS b, (CASE WHEN count(*) FILTER (WHERE PricingStrategy IS NOT NULL AND PricingStrategy IS NOT NULL) >= 2 AND var_pop(PricingStrategy) FILTER (WHERE PricingStrategy IS NOT NULL AND PricingStrategy IS NOT NULL) > 0 AND var_pop(PricingStrategy) FILTER (WHERE PricingStrategy IS NOT NULL AND PricingStrategy IS NOT NULL) > 0 THEN 1.0 END)::DOUBLE AS r FROM t
UNION ALL SELECT 'PricingStrategy' AS a, 'FraudResult' AS b, (CASE WHEN count(*) FILTER (WHERE PricingStrategy IS NOT NULL AND FraudResult IS NOT NULL) >= 2 AND var_pop(PricingStrategy) FILTER (WHERE PricingStrategy IS NOT NULL AND FraudResult IS NOT NULL) > 0 AND var_pop(FraudResult) FILTER (WHERE PricingStrategy IS NOT NULL AND FraudResult IS NOT NULL) > 0 THEN corr(PricingStrategy, FraudResult) FILTER (WHERE PricingStrategy IS NOT NULL AND FraudResult IS NOT NULL) END)::DOUBLE AS r FROM t
UNION ALL SELECT 'FraudResult' AS a, 'CountryCode' AS b, (CASE WHEN count(*) FILTER (WHERE FraudResult IS NOT NULL AND CountryCode IS NOT NULL) >= 2 AND var_pop(FraudResult) FILTER (WHERE FraudResult IS NOT NULL AND CountryCode IS NOT NULL) > 0 AND var_pop(CountryCode) FILTER (WHERE FraudResult IS NOT NULL AND CountryCode IS NOT NULL) > 0 THEN corr(FraudResult, CountryCode) FILTER (WHERE FraudResult IS NOT NULL AND CountryCode IS NOT NULL) END)::DOUBLE AS r FROM t
UNION ALL SELECT 'FraudResult' AS a, 'Amount' AS b, (CASE WHEN count(*) FILTER (WHERE FraudResult IS NOT NULL AND Amount IS NOT NULL) >= 2 AND var_pop(FraudResult) FILTER (WHERE FraudResult IS NOT NULL AND Amount IS NOT NULL) > 0 AND var_pop(Amount) FILTER (WHERE FraudResult IS NOT NULL AND Amount IS NOT NULL) > 0 THEN corr(FraudResult, Amount) FILTER (WHERE FraudResult IS NOT NULL AND Amount IS NOT NULL) END)::DOUBLE AS r FROM t
UNION ALL SELECT 'FraudResult' AS a, 'Value' AS b, (CASE WHEN count(*) FILTER (WHERE FraudResult IS NOT NULL AND Value IS NOT NULL) >= 2 AND var_pop(FraudResult) FILTER (WHERE FraudResult IS NOT NULL AND Value IS NOT NULL) > 0 AND var_pop(Value) FILTER (WHERE FraudResult IS NOT NULL AND Value IS NOT NULL) > 0 THEN corr(FraudResult, Value) FILTER (WHERE FraudResult IS NOT NULL AND Value IS NOT NULL) END)::DOUBLE AS r FROM t
UNION ALL SELECT 'FraudResult' AS a, 'PricingStrategy' AS b, (CASE WHEN count(*) FILTER (WHERE FraudResult IS NOT NULL AND PricingStrategy IS NOT NULL) >= 2 AND var_pop(FraudResult) FILTER (WHERE FraudResult IS NOT NULL AND PricingStrategy IS NOT NULL) > 0 AND var_pop(PricingStrategy) FILTER (WHERE FraudResult IS NOT NULL AND PricingStrategy IS NOT NULL) > 0 THEN corr(FraudResult, PricingStrategy) FILTER (WHERE FraudResult IS NOT NULL AND PricingStrategy IS NOT NULL) END)::DOUBLE AS r FROM t
UNION ALL SELECT 'FraudResult' AS a, 'FraudResult' AS b, (CASE WHEN count(*) FILTER (WHERE FraudResult IS NOT NULL AND FraudResult IS NOT NULL) >= 2 AND var_pop(FraudResult) FILTER (WHERE FraudResult IS NOT NULL AND FraudResult IS NOT NULL) > 0 AND var_pop(FraudResult) FILTER (WHERE FraudResult IS NOT NULL AND FraudResult IS NOT NULL) > 0 THEN 1.0 END)::DOUBLE AS r FROM t
