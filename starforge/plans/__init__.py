"""The sales warehouse composed from the generic operators.

* ``silver``         bronze -> silver cleansing, one function per table
* ``gold``           the star: dim_customers, dim_products, fact_sales
* ``checks``         data-quality checks and the post-load scorecard
* ``reports``        customer, product and trend reports on the star
* ``audits``         lineage, decoding and source-integration audits
* ``estimates``      cheap estimates for very large fact tables
* ``models``         customer clusters, revenue forecast, churn scores (Spark ML)
* ``ingest``         raw CSV delivery -> bronze, with a quarantine
* ``refresh``        the refresh runs (silver, gold, whole warehouse) and the
  :class:`~starforge.plans.refresh.Warehouse` handle they share
* ``reference_sql``  what each query returns, stated as DuckDB SQL for tests
* ``jobs``           one ``(spark, source_dir)`` entry point per query
"""
