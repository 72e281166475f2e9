"""lakemill: composable Spark DataFrame jobs for four kinds of data work.

* ingest   -- uploaded CSV objects become clean JSON Lines, in batch or from a stream of
              arrival events;
* sales    -- a denormalised sales table, monthly trends, top products and
              reconciliation of actual revenue against targets;
* sensors  -- per-device z-score outliers, late or backdated readings and their reports;
* modelling -- profiling, imputation, encoding, correlation and a random forest that
              predicts survival from a labelled passenger table.

Every operator is a function from DataFrame(s) to a lazy DataFrame built from
built-in Spark SQL expressions, so Catalyst plans it and the work runs on the
executors.  ``lakemill.plans`` binds the operators to concrete tables.
"""

__version__ = "0.1.0"
