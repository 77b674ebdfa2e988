"""georeach: IP geolocation and regional audience selection on Spark.

Ties analytics events to accounts, ranks each account's IP addresses, locates
addresses in an IP block table with a bucketed range join, studies how well
signup, purchase and activity locations agree, and lists the current members
of a region.
"""

__version__ = "0.1.0"
