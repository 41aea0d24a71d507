"""Retail store data: five delimited datasets, a bulk load that skips malformed lines, and reports."""
