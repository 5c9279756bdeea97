"""spendcrawl: spend-by-city warehouse and job-board crawl analytics on Spark.

Two batch workloads expressed as DataFrame operators:

* the spend warehouse loads raw company addresses and a city list, finds the city
  named in each free-text address, totals spend by city and checks the result
  with declarative data tests;
* the crawl side validates job searches, builds search URLs, reads fetched result
  pages from a crawl log, extracts offer counts and job cards, and keeps a
  postings table current.

Every operator takes and returns DataFrames (or Columns) and leaves physical
planning to Catalyst; Python runs on executors only to fetch pages and to walk
HTML.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
