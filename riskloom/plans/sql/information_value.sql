-- Information value per attribute (amount cut at its deciles) against the fraud flag.
WITH l AS (
  SELECT 'ProductCategory' AS feature, CAST(ProductCategory AS VARCHAR) AS value, FraudResult AS y FROM transactions WHERE ProductCategory IS NOT NULL
  UNION ALL SELECT 'ChannelId' AS feature, CAST(ChannelId AS VARCHAR) AS value, FraudResult AS y FROM transactions WHERE ChannelId IS NOT NULL
  UNION ALL SELECT 'ProviderId' AS feature, CAST(ProviderId AS VARCHAR) AS value, FraudResult AS y FROM transactions WHERE ProviderId IS NOT NULL
  UNION ALL SELECT 'PricingStrategy' AS feature, CAST(PricingStrategy AS VARCHAR) AS value, FraudResult AS y FROM transactions WHERE PricingStrategy IS NOT NULL
  UNION ALL SELECT 'Amount' AS feature,
         CAST((CASE WHEN a > q[1] THEN 1 ELSE 0 END) + (CASE WHEN a > q[2] THEN 1 ELSE 0 END)
              + (CASE WHEN a > q[3] THEN 1 ELSE 0 END) + (CASE WHEN a > q[4] THEN 1 ELSE 0 END)
              + (CASE WHEN a > q[5] THEN 1 ELSE 0 END) + (CASE WHEN a > q[6] THEN 1 ELSE 0 END)
              + (CASE WHEN a > q[7] THEN 1 ELSE 0 END) + (CASE WHEN a > q[8] THEN 1 ELSE 0 END)
              + (CASE WHEN a > q[9] THEN 1 ELSE 0 END) AS VARCHAR) AS value, y
    FROM (SELECT Amount AS a, FraudResult AS y FROM transactions WHERE Amount IS NOT NULL AND NOT isnan(Amount)),
         (SELECT quantile_cont(Amount, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS q
          FROM transactions WHERE Amount IS NOT NULL AND NOT isnan(Amount))),
c AS (SELECT feature, value, count(*) AS total, COALESCE(sum(y), 0) AS bad FROM l GROUP BY feature, value),
t AS (SELECT *, total - bad AS good, sum(total - bad) OVER (PARTITION BY feature) AS G,
             sum(bad) OVER (PARTITION BY feature) AS B FROM c)
SELECT feature,
       CASE WHEN min(G) > 0 AND min(B) > 0
            THEN sum((good / G - bad / B) * ln((good / G + 1e-6) / (bad / B + 1e-6))) END AS iv
FROM t GROUP BY feature
