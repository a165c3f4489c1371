"""cohortkit: cohort features, model selection and evaluation as Spark jobs.

The package turns clinical event tables (persons, conditions, drug exposures,
observations), encounter-style record exports and a wide school-district table
into analysis-ready tables, and selects, tunes and scores models on them.

Layout:
  sources/    typed readers, ingest with quarantine, CSV round trip, table sinks
  functions/  Column builders (hash split keys, date parsing, safe ratios)
  operators/  reusable DataFrame operators (concept pivots, ranks, quantiles,
              profiles, metrics, nearest neighbours, feature selection)
  plans/      the named jobs, each a function of (spark, data_dir)
  streaming/  incremental and streaming maintenance of feature tables
"""

__version__ = "0.1.0"
