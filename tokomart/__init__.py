"""tokomart: a retail star-schema warehouse built from Spark DataFrame jobs.

Raw shop feeds (customer registry, product catalog, transaction bookings with
a nested basket) are cleaned into operational tables, tracked as type-2
history, shaped into a star of six dimensions and one sales fact, loaded
incrementally, checked for quality, reported on and exported as CSV.

Layout:
  functions/  column expressions (trimming, money, calendar keys, hashes, basket)
  sources/    reading feeds and stored tables, writing tables and CSV exports
  operators/  DataFrame -> DataFrame steps (cleaning, history, dimensions, fact)
  plans/      jobs that chain operators over stored tables, and reports on them
  streaming/  Structured Streaming versions of the landing-feed jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
