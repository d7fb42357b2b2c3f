"""riskloom: customer credit-risk analytics on Spark DataFrames.

Turns a raw feed of signed mobile-money transactions into per-customer
behavioural features, a clustered proxy risk label, trained classifiers and
300-850 credit scores, and scores JSON scoring requests in batch or as a
stream.  Every step is a lazy DataFrame transformation or a distributed
MLlib fit; only model-sized state (vocabularies, centroids, weights,
scalar statistics) ever reaches the Spark driver.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
