-- Each transaction's categorical values replaced by their weight of evidence (0 when unknown).
WITH l AS (
  SELECT 'ProductCategory' AS feature, CAST(ProductCategory AS VARCHAR) AS value, FraudResult AS y FROM transactions WHERE ProductCategory IS NOT NULL
  UNION ALL SELECT 'ChannelId' AS feature, CAST(ChannelId AS VARCHAR) AS value, FraudResult AS y FROM transactions WHERE ChannelId IS NOT NULL
  UNION ALL SELECT 'ProviderId' AS feature, CAST(ProviderId AS VARCHAR) AS value, FraudResult AS y FROM transactions WHERE ProviderId IS NOT NULL
  UNION ALL SELECT 'PricingStrategy' AS feature, CAST(PricingStrategy AS VARCHAR) AS value, FraudResult AS y FROM transactions WHERE PricingStrategy IS NOT NULL),
c AS (SELECT feature, value, count(*) AS total, COALESCE(sum(y), 0) AS bad FROM l GROUP BY feature, value),
t AS (SELECT *, total - bad AS good, sum(total - bad) OVER (PARTITION BY feature) AS G,
             sum(bad) OVER (PARTITION BY feature) AS B FROM c),
m AS (SELECT feature, value, CASE WHEN G > 0 AND B > 0 THEN ln((good / G + 1e-6) / (bad / B + 1e-6)) END AS woe FROM t)
SELECT x.TransactionId,
       COALESCE(m0.woe, 0)::DOUBLE AS ProductCategory_woe,
       COALESCE(m1.woe, 0)::DOUBLE AS ChannelId_woe,
       COALESCE(m2.woe, 0)::DOUBLE AS ProviderId_woe,
       COALESCE(m3.woe, 0)::DOUBLE AS PricingStrategy_woe
FROM transactions AS x
LEFT JOIN (SELECT value, woe FROM m WHERE feature = 'ProductCategory') AS m0 ON m0.value = CAST(x.ProductCategory AS VARCHAR)
LEFT JOIN (SELECT value, woe FROM m WHERE feature = 'ChannelId') AS m1 ON m1.value = CAST(x.ChannelId AS VARCHAR)
LEFT JOIN (SELECT value, woe FROM m WHERE feature = 'ProviderId') AS m2 ON m2.value = CAST(x.ProviderId AS VARCHAR)
LEFT JOIN (SELECT value, woe FROM m WHERE feature = 'PricingStrategy') AS m3 ON m3.value = CAST(x.PricingStrategy AS VARCHAR)
