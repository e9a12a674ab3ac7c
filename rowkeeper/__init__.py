"""rowkeeper: relational integrity rules for order tables, as Spark jobs.

The package gives large order, customer and product tables the rules a
relational database would enforce on them -- exact order totals and their
reconciliation, stock checks and adjustments, defaults and constraint
validation, cascading and restricted deletes, audit stamps, deterministic
numbering, and row changes that can be previewed, applied once and rolled
back -- expressed as DataFrame transformations that Catalyst plans and
Spark distributes.

Layout:

* ``rowkeeper.spec``        declared schemas and rules of the order tables
* ``rowkeeper.sources``     reading extracts and feeds, writing tables
* ``rowkeeper.functions``   column expressions (money, text, JSON, SQL functions)
* ``rowkeeper.operators``   DataFrame -> DataFrame operators
* ``rowkeeper.streaming``   Structured Streaming versions of the feed operators
* ``rowkeeper.plans``       end-to-end jobs over a folder of tables
"""

__version__ = "0.1.0"
