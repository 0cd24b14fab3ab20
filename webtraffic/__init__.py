"""Direct (type-in) traffic analytics for parked domains on Apache Spark.

Raw HTTP request logs become classified, pseudonymized hits; hits become
totals, weekly direct-hit rates, exact daily unique visitors, top referrers and
paths, hour-of-day histograms and CSV exports, for one domain or a portfolio.
"""
