"""nestwise: relocation and cost-of-living analytics on Apache Spark.

The library turns raw rental listings, food outlets and a travel-time log into
clean tables, per-listing features and per-area summaries, and answers whole
tables of user requests (rank areas, compare areas, find food, free-text
searches) with joins, aggregates and windows.  Models (rent regression,
suitability classification, segmentation, density outliers) are trained with
Spark MLlib or with DataFrame programs where MLlib has no equivalent.
"""

__all__ = ["functions", "sources", "operators", "ml", "plans", "streaming"]
