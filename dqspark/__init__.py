"""Spark-native data-quality engine for messy daily feeds.

Raw customer, event and order feeds are standardized, de-duplicated per
ingest date, validated into clean and quarantine tables with explicit reject
reasons, and summarised into hourly and daily volume and quality metrics,
validation reports and partial-load alerts.  Every operator is a lazy
DataFrame transformation keyed by ``ingest_date``, so one day and a long
backfill run through the same plan.
"""

__version__ = "0.1.0"
