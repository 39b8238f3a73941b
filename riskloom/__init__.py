"""riskloom: credit-risk feature engineering, profiling and modelling on Spark.

The library turns an applicant table and its history tables (credit-bureau
records, earlier applications, instalments, card and point-of-sale balances)
into one feature row per applicant, profiles the data and reports default
rates by segment, cross-fits classifiers with Spark MLlib, and evaluates and
blends their scores. Every job is a DataFrame plan: history tables are reduced
to one row per applicant with a single aggregation each, then left-joined on
the applicant key.
"""

__version__ = "0.1.0"
