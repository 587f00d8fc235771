"""Named jobs over the feed tables.

Every job is a function ``job(spark, folder, ...)`` that reads the Parquet
tables in ``folder`` and returns a DataFrame; parameters have defaults so each
job also runs with just ``(spark, folder)``. Jobs that maintain a warehouse
write it under the shared run folder (see :mod:`feedmart.session`) unless a
warehouse root is passed.

Report jobs also accept, in place of the folder, the tables returned by
:func:`feedmart.plans.base.materialise_current`: current content gated and
staged once, so a batch of reports reads the lines a single time.
"""
