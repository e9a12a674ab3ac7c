"""Promise stock to requests in order, so that no unit is promised twice.

Whether a request is filled depends on all earlier requests for its product:
one that is too large is passed over, and later ones may still be filled.  So
the requests of one product form a chain.  To keep a best seller parallel, its
chain is cut into chunks of bounded size.  Each chunk is served on its own from
an assumed opening stock, at first as if every earlier request had been filled.
Where the chunk before it ends with another stock, the chunk is served again.
The rounds end when every chunk started from the right stock.  That is soon:
once a product has run out, its chunks end alike from almost any opening stock.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowkeeper.operators.keys import key_set
from rowkeeper.operators.numbering import number_rows
from rowkeeper.session import cut

#: Requests of one product that a task serves in one go.
CHUNK_ROWS = 1 << 18


def _serve(requests: DataFrame, opening: DataFrame) -> DataFrame:
    """Add ``filled`` and ``stock_left``: serve each (product, chunk) in order, from its ``opening`` stock.

    Without an opening stock the product does not exist; without ``active`` it is not for sale.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, left = None, None
        for batch in batches:
            filled, after = [], []
            columns = (batch.column(c).to_pylist() for c in ("_product", "_chunk", "opening", "active", "quantity"))
            for product, chunk, start, active, quantity in zip(*columns):
                if (product, chunk) != place:
                    place, left = (product, chunk), start
                served = bool(active) and left is not None and quantity is not None and left >= quantity
                if served:
                    left -= quantity
                filled.append(served)
                after.append(left)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(filled, pa.bool_()), pa.array(after, pa.int64())],
                                             [*batch.schema.names, "filled", "stock_left"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in requests.schema)
    return (requests.join(opening, ["_product", "_chunk"], "left").select(*requests.columns, "opening", "active")
            .repartition("_product", "_chunk").sortWithinPartitions("_product", "_chunk", "_at")
            .mapInArrow(run, f"{fields}, opening bigint, active boolean, filled boolean, stock_left bigint")
            .drop("opening", "active"))


def reserve(requests: DataFrame, products: DataFrame, order_by: list, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Add ``filled`` and ``stock_left`` to ``requests``, which have ``product_id`` and ``quantity``.

    Requests are served in ``order_by`` order.  One is filled if its product
    exists, is active and has at least ``quantity`` left, which is then taken; a
    negative quantity gives stock back.  ``stock_left`` is the product's stock
    after the request, NULL if the product does not exist.
    """
    numbered = number_rows(requests.withColumn("_product", F.col("product_id")), ["_product", *order_by], "_at", start=0)
    placed = numbered.withColumn("_chunk", F.floor(F.col("_at") / chunk_rows))
    stock = products.filter("product_id IS NOT NULL").select(
        F.col("product_id").alias("_product"), F.col("stock_quantity").cast("bigint").alias("_stock"), F.col("is_active").alias("active"))
    # One row for each product and chunk; only this summary is scanned in order.
    in_order = Window.partitionBy("_product").orderBy("_chunk")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    opening = cut(placed.groupBy("_product", "_chunk").agg(F.sum("quantity").alias("_asked")).join(stock, "_product")
                  .withColumn("_first", F.row_number().over(in_order) == 1)
                  .withColumn("_long", F.count(F.lit(1)).over(Window.partitionBy("_product")) > 1)
                  .withColumn("opening", F.greatest(F.col("_stock") - F.coalesce(F.sum("_asked").over(earlier), F.lit(0)),
                                                    F.when(F.col("_first"), F.col("_stock")).otherwise(F.lit(0)))))
    chains = opening.filter("_long")
    if not chains.isEmpty():
        parts = placed.join(key_set(chains, "_product"), "_product", "left_semi").select("_product", "_chunk", "_at", "quantity")
        chains, stale = chains.withColumn("closing", F.lit(None).cast("bigint")), chains
        while not stale.isEmpty():
            closing = (_serve(parts.join(stale.select("_product", "_chunk"), ["_product", "_chunk"], "left_semi"), stale)
                       .groupBy("_product", "_chunk").agg(F.max_by("stock_left", "_at").alias("_new")))
            known = chains.join(closing, ["_product", "_chunk"], "left").withColumn("closing", F.coalesce("_new", "closing")).drop("_new")
            right = F.when(F.col("_first"), F.col("opening")).otherwise(F.lag("closing").over(in_order))
            chains = cut(known.withColumn("_right", right).withColumn("_stale", F.col("_right") != F.col("opening"))
                         .withColumn("opening", F.col("_right")).drop("_right"))
            stale = chains.filter("_stale")
            chains = chains.drop("_stale")
        opening = opening.filter("NOT _long").select("_product", "_chunk", "opening", "active").unionByName(
            chains.select("_product", "_chunk", "opening", "active"))
    return _serve(placed, opening).drop("_product", "_chunk", "_at")
