"""hirescope: job-listing analytics on Apache Spark (extraction, cleaning, history, reports)."""
