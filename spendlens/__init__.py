"""spendlens: advertising delivery analytics on Spark.

Delivery reports from many platforms are conformed to one fact table, enriched
from placement dictionaries, priced by buy model, capped at planned budgets and
given fees; KPI, pacing and data-quality reports, warehouse loading, title
matching and text ranking are built on top.  Every job is a DataFrame plan.
"""
