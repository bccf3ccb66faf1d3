"""sitebook: operational reporting jobs on Apache Spark.

Four domains share one toolkit:

* procurement - staged estimate, order and receipt lines, cost-centre rules,
  the estimate-versus-order-versus-receipt mart and its reports;
* fleet - spreadsheet exports decoded into typed, report-stamped tables;
* attendance - gate events turned into shifts, paired intervals and headcounts;
* wearables - smartwatch hand-outs, activity shares and device stock reports.

Every job is a chain of DataFrame transformations; reusable pieces live in
``functions`` (column expressions), ``operators`` (DataFrame to DataFrame),
``sources`` (readers and the atomic table store), ``plans`` (domain jobs) and
``streaming`` (incremental versions of the gate jobs).
"""

__version__ = "0.1.0"
