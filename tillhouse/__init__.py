"""A retail data warehouse on Spark: from raw JSON feeds to a Data Vault, star schema and data quality checks."""

import logging

__version__ = "0.2.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())
