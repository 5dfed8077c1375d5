"""tessera: Spark jobs that turn messy transactional extracts into trustworthy analytics.

Two models are built and checked here:

* a restaurant model: a flat visit export and a restaurant list are cleaned and
  normalised into nine relational tables, new visits are appended in bulk, the load is
  reconciled against its source, and revenue is reported;
* a viewing model: two sources of sports-video viewing transactions are merged and
  de-duplicated into a star schema partitioned by year, validated, and reported on.

Every job is a DataFrame transformation made of Spark's own functions, so Catalyst
plans it and Spark partitions and shuffles the work.  ``tessera.jobs`` exposes each
job as a function of a session and a folder of source tables.
"""

__all__ = ["session", "workspace", "jobs"]
