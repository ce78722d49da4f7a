"""DataFrame-to-DataFrame transformations.

Every table holds all feeds, keyed by ``dataset_id``. Feed sizes are heavily skewed, so joins, aggregations and
windows use composite keys such as (feed, trip) or (feed, stop), and anything grouped by feed alone is partially
aggregated before the shuffle. No join has a broadcast hint: Spark broadcasts only below its size threshold.
"""
