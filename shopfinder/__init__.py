"""Indoor positioning on Spark: which shop was a phone in, given its Wi-Fi scan?

Labelled scans (``user_shop_behavior``) say which shop a phone was in; query scans
(``evaluation_public``) must be located.  The package turns raw ``bssid|rssi|connected``
lists into a long readings table, builds per-shop profiles, and locates queries by several
scoring rules and by exact nearest-neighbour search, all as Spark DataFrame plans.

Layout:

* ``functions`` - column expressions (parsing, time stamps, exact ordering keys).
* ``sources``   - typed readers and writers (CSV, Parquet, LIBSVM, per-mall splits).
* ``operators`` - DataFrame-to-DataFrame building blocks (readings, profiles, sets, ranks,
  neighbour search, dictionaries, vocabularies, dense signals).
* ``plans``     - locators, feature jobs, reports and evaluation built from the operators.
* ``models``    - SVD reduction and decision trees on MLlib.
* ``streaming`` - Structured Streaming ingest and online location.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
