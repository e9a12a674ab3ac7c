"""Preparing text corpora for language-model training, as Spark jobs.

One module per operation; each has an operator over DataFrames and a job
``job(spark, root)`` that applies it to the tables under a folder:

* ``sharding``   stable placement of rows by a weighted hash tree
* ``bpe``        byte-level BPE encoding and decoding
* ``neardup``    near-duplicate groups by shingle similarity
* ``passages``   removal of passages that repeat anywhere in the corpus
* ``language``   language identification by compression
* ``quality``    text rules with host-level verdicts
* ``urls``       URL rules and learned path templates
* ``packing``    packing token sequences into fixed-length training rows
* ``exact``      exact duplicates, robust to very frequent texts
* ``chat``       collapsing logged conversation snapshots and rendering chats
"""
