"""strata: an e-commerce medallion pipeline on Apache Spark.

Raw landing files become append-only bronze tables with lineage columns,
bronze is refined into one-row-per-key silver tables by upserts, and silver
feeds a gold star schema (customer, product and date dimensions, sales and
order facts) plus KPI and reporting marts. Quality gates sit between the
layers. Every step is a DataFrame transformation, so Catalyst plans it and
the work is spread over the cluster.
"""

__version__ = "0.1.0"
