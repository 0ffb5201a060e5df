"""basketry: retail order and basket analytics on Spark.

Raw grocery order feeds become basket, client and catalogue tables; reports
rank what sells and when; clients are segmented by recency, frequency and
item volume (RFM deciles, then k-means); frequent itemsets and association
rules are mined within each segment. Every operator takes and returns Spark
DataFrames, so Catalyst plans the whole job and only model-sized values
(quantile splits, cluster centres, scores) ever reach the Python driver.
"""

__version__ = "0.1.0"
