"""rewardlens: receipt and rewards analytics on Apache Spark.

The package turns raw document-store exports of a receipt-scanning rewards
app (brands, users, receipts, a damaged user text export and a receipt change
feed) into a typed four-table model, answers business questions over it, and
audits the data for missing values, contradictions, orphans and weak join
keys.  Every job is a DataFrame plan: reads are pruned Parquet scans, heavy
work happens on executors, and nothing is collected to the driver except
one-row results that parameterise a later plan.

Layout:

* ``functions``  column expressions (time, money text, ids, item fields)
* ``sources``    readers for the raw exports and atomic table writers
* ``operators``  reusable relational building blocks (dense ids, anti joins,
                 pair counts, null profiles, connected components, ...)
* ``plans``      the jobs and queries themselves
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

from rewardlens.session import build_session, checkpoint_dir

__all__ = ["build_session", "checkpoint_dir"]
