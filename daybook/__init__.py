"""daybook: Spark jobs for wide time-use survey tables.

The survey table has one row per respondent day with hundreds of activity
columns.  The library classifies activity columns into categories by prefix
rules, totals each category per respondent, labels and filters respondents,
audits implausible days, reports cohort means in several equivalent forms,
and ingests late CSV deliveries in batch or as a stream.
"""

__version__ = "0.1.0"
