"""End-to-end jobs.

Each job is a function ``job(spark, root, **params) -> DataFrame`` that reads
the staged tables under folder ``root``, runs the operators and returns its
result.  Jobs that write tables do so under a fresh folder of the shared
working folder (see :mod:`rowkeeper.session`) and return their result read
back from what they wrote.
"""
