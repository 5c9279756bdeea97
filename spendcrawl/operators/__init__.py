"""DataFrame -> DataFrame operators of the spend warehouse and the crawl pipeline."""
