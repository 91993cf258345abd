"""encore: a Spark-native star-schema loader for music-streaming activity logs.

Raw app events and a song catalogue become one plays fact table and four
dimensions (users, songs, artists, time). Three load profiles are offered,
each a preset over the same DataFrame operators:

* ``warehouse`` - append-only loads, title-only matching, de-duplicated fact
  with a dense identity key;
* ``lake`` - JSON read with inferred types, exact matching, Parquet tables
  that are replaced on every run;
* ``hourly`` - typed staging that is replaced, whole-second matching, an MD5
  play key, appended dimensions and a data-quality gate.

Subpackages:

* :mod:`encore.functions` - column expressions (time, text, keys, ids);
* :mod:`encore.sources` - table readers and JSON landing-file loaders;
* :mod:`encore.operators` - joins, de-duplication, counts, identity keys,
  table writes and quality checks;
* :mod:`encore.plans` - star builders, whole load jobs and analytics;
* :mod:`encore.streaming` - incremental file loads and windowed counts.
"""

__version__ = "0.1.0"
