"""revledger: revenue reporting over dated billing and sales snapshots, on Spark.

The library turns loads of billing tables (usage charges, promotions,
adjustments, prepaid allocations, contracts, infrastructure records) and shop
sales into three reports keyed by (date, province_code, product_code):

* sale revenue: net shop sales of a daily load,
* daily service revenue: provisional usage charges of a daily load,
* monthly close: usage - promotion + adjustment + allocation of a closed cycle,

plus the operators they are built from and audits of the loads they read.
Every function maps DataFrames to DataFrames; reading and writing stay at the
edges (``revledger.sources``).
"""

__version__ = "0.1.0"
