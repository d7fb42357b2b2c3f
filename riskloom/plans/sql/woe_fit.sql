-- Weight of evidence of each non-null value per feature against the fraud flag.
WITH l AS (
  SELECT 'ProductCategory' AS feature, CAST(ProductCategory AS VARCHAR) AS value, FraudResult AS y FROM transactions WHERE ProductCategory IS NOT NULL
  UNION ALL SELECT 'ChannelId' AS feature, CAST(ChannelId AS VARCHAR) AS value, FraudResult AS y FROM transactions WHERE ChannelId IS NOT NULL
  UNION ALL SELECT 'ProviderId' AS feature, CAST(ProviderId AS VARCHAR) AS value, FraudResult AS y FROM transactions WHERE ProviderId IS NOT NULL
  UNION ALL SELECT 'PricingStrategy' AS feature, CAST(PricingStrategy AS VARCHAR) AS value, FraudResult AS y FROM transactions WHERE PricingStrategy IS NOT NULL),
c AS (SELECT feature, value, count(*) AS total, COALESCE(sum(y), 0) AS bad FROM l GROUP BY feature, value),
t AS (SELECT *, total - bad AS good, sum(total - bad) OVER (PARTITION BY feature) AS G,
             sum(bad) OVER (PARTITION BY feature) AS B FROM c)
SELECT feature, value, total::BIGINT AS total, bad::BIGINT AS bad, good::BIGINT AS good,
       CASE WHEN G > 0 AND B > 0 THEN ln((good / G + 1e-6) / (bad / B + 1e-6)) END AS woe
FROM t
