"""League analytics on Spark.

Flattens landed fantasy-football league payloads (leagues, members, rosters,
weekly lineups, transactions, players) into typed tables, computes standings,
weekly high scores and trade returns, reprices past seasons under other prize
rules, and generates and audits round-robin schedules.  Every operator is a
``DataFrame -> DataFrame`` function that covers any number of leagues at once.
"""

__all__ = ["session", "schemas"]
