"""dimkit: slowly changing dimension loads and dimension analytics on Apache Spark.

The package keeps curated ("silver") dimension tables up to date from raw
("bronze") Parquet extracts: Type 2 loads that keep every version of every
business key, Type 1 upserts, full refreshes, and the reports a data team runs
around them (history audits, extract diffs, usage attribution, streaming loads).

Every transformation is a function from DataFrames to a DataFrame built from
built-in Spark SQL expressions, so Catalyst plans it and the work scales with
the cluster. I/O stays at the edges (``dimkit.sources``); ready-to-run jobs over
a storage root live in ``dimkit.plans`` and ``dimkit.streaming``.
"""

from dimkit.errors import ConfigError, LoadRejected, StoreError
from dimkit.spec import TableSpec

__all__ = ["ConfigError", "LoadRejected", "StoreError", "TableSpec"]
