"""mostrador: set-based Spark jobs for an online shop's data.

The package turns the shop's stored tables (catalog, accounts, orders, order
lines, payments) and its request logs (cart and wishlist commands, checkout and
back-office actions, API calls, payment webhooks) into new tables, reports and
outboxes.  Every operator is a pure ``DataFrame -> DataFrame`` function built
from Spark's built-in expressions, so Catalyst can prune, push down and plan
the work; nothing is collected to the driver.

Layout:

* ``sources``   typed scans of the shop tables and logs, writers and exports
* ``functions`` column expressions shared by the operators (parsing, text,
  hashing, JSON merging, ordering)
* ``operators`` the shop's data operations, grouped by domain
* ``plans``     whole jobs: read the tables under a location, run operators
* ``streaming`` the same jobs kept current from logs read as streams
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
