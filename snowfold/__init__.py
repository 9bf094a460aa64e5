"""snowfold: a Spark-native builder for a pet-store sales snowflake schema.

Delivered CSV records land in an all-text staging table, are cleaned and typed, split into
deduplicated dimensions and sub-dimensions with repeatable surrogate keys, resolved into a
sales fact, checked against the warehouse constraints and published. Reports run over the
published tables. Every step is a DataFrame plan that Catalyst optimises and executors run.
"""

__version__ = "0.1.0"
