"""feedsmith: ingest, route, validate, curate and search e-commerce feeds with Spark.

Four feeds (transactions, social posts, ad campaigns, web access logs) arrive as
landing files or topic messages. They are routed by record shape into a raw
zone, validated by declarative rules, deduplicated, split into cleaned and
quarantine tables, scored with a reliability KPI per feed, and searched.
Every step is a DataFrame transformation planned by Catalyst.
"""

__version__ = "0.1.0"
