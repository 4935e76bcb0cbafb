"""cadence: customer analytics and model monitoring as Spark jobs.

Three batch workloads, each written as DataFrame transformations:

* churn: invoice lines -> daily ledger -> weekly RFM -> BG/NBD scores ->
  32-column customer report routed to tenant tables (``cadence.plans.churn``);
* monitoring: baseline and scored engagement tables -> KL/KS drift,
  silhouette, segment rules and a Stable/Dropped verdict
  (``cadence.plans.monitoring``);
* fraud: labelled card transactions -> stratified split -> class-balanced
  random forest -> held-out report (``cadence.plans.fraud``).

Building blocks live in ``functions`` (column expressions), ``operators``
(DataFrame -> DataFrame steps), ``sources`` (tables, sinks, metrics) and
``streaming`` (incremental versions of the ledger jobs).
"""

__version__ = "0.1.0"
