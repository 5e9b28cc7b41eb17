"""ledgerline: Spark-native analytics for company financial statements.

Landed statement responses are decoded, reduced to their latest annual
reports and loaded insert-if-absent into an entity-attribute-value fact
store; dashboards pivot the facts per company and fiscal period and derive
margins, liquidity and revenue growth for every company at once.
"""

__version__ = "0.1.0"
