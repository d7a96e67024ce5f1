"""starforge: a Spark-native sales warehouse.

Raw CRM and ERP extracts are loaded into a bronze layer, cleansed into a
silver layer and modelled into a gold star schema (two dimensions and one
fact), with data-quality checks and sales reports on top.  Everything is
expressed with DataFrame operations so that Catalyst plans the work and it
scales with the cluster.

Packages:

* ``starforge.functions``  column expressions (cleansing rules)
* ``starforge.operators``  reusable DataFrame operators (dedup, validity
  intervals, surrogate keys, lookups, checks, profiles)
* ``starforge.sources``    bronze readers, CSV delivery parsing, table store
* ``starforge.plans``      the warehouse itself: silver, gold, checks, reports
* ``starforge.streaming``  incremental and streaming variants of the loads
"""

__version__ = "0.1.0"
