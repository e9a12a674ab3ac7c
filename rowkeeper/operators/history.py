"""Versions of rows over time, and changes that do not fit the rows they name.

Both follow each key through its changes in ``change_id`` order.  What a
change meets depends only on the last earlier change of the right kind, which
the chunked scans of :mod:`rowkeeper.operators.scan` find without bringing a
key's whole history into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowkeeper.operators.scan import CHUNK_WIDTH, last_before, running_sum
from rowkeeper.session import cut

#: Order of the stored rows: before every change.
OPENING = -1


def row_versions(table: DataFrame, changes: DataFrame, key: str, width: int = CHUNK_WIDTH) -> DataFrame:
    """Every version of every row: ``<key>, version, image, valid_from, valid_to``.

    ``table`` has one row per key, valid from its ``updated_at``; ``changes``
    are de-duplicated.  An update that changes the key deletes one row and
    inserts another.  Inserts of present keys, updates and deletes of absent
    ones, and changes without the key they need have no effect.  An update of
    nothing but ``updated_at`` starts no version.  ``image`` holds the other
    columns; versions are numbered from 1 and count on after a deletion.
    """
    columns = [c for c in table.columns if c != "updated_at"]
    opening = table.select(F.col(key).alias("_k"), F.lit(OPENING).cast("bigint").alias("change_id"),
                           F.lit("I").alias("op"), F.struct(*columns).alias("image"),
                           F.col("updated_at").alias("ts"))
    old, new = F.col(f"before.{key}"), F.col(f"after.{key}")
    image = F.struct(*(F.col(f"after.{c}").alias(c) for c in columns))
    event = lambda k, op: F.struct(k.alias("_k"), op.alias("op"), image.alias("image"))
    events = F.when((F.col("op") == "U") & (old != new), F.array(event(old, F.lit("D")), event(new, F.lit("I")))) \
        .otherwise(F.array(event(F.when(F.col("op") == "D", old).otherwise(new), F.col("op"))))
    fed = (changes.select("change_id", "ts", F.explode(events).alias("e"))
           .select("e._k", "change_id", "e.op", "e.image", "ts").filter("_k IS NOT NULL"))

    toggled = last_before(opening.unionByName(fed), "_k", "change_id",
                          F.when(F.col("op") != "U", F.col("op")), "_last", width)
    present = F.coalesce(F.col("_last") == "I", F.lit(False))
    effective = cut(toggled.filter(F.when(F.col("op") == "I", ~present).otherwise(present)).drop("_last"))
    compared = last_before(effective, "_k", "change_id", F.when(F.col("op") != "D", F.col("image")), "_was", width)
    turns = cut(compared.filter((F.col("op") != "U") | ~F.col("image").eqNullSafe(F.col("_was")))
                .select("_k", "change_id", "op", "image", "ts", (-F.col("change_id")).alias("_backwards")))
    numbered = running_sum(turns, "_k", "change_id", F.when(F.col("op") == "D", 0).otherwise(1), "version", width)
    return (last_before(numbered, "_k", "_backwards", F.col("ts"), "valid_to", width).filter("op <> 'D'")
            .select(F.col("_k").alias(key), F.col("version").cast("int").alias("version"), "image",
                    F.col("ts").alias("valid_from"), "valid_to"))


#: What can be wrong with a change; the first that holds is reported.
PROBLEMS = ("image", "missing", "differs", "exists")


def misfit_changes(table: DataFrame, changes: DataFrame, key: str, width: int = CHUNK_WIDTH) -> DataFrame:
    """``change_id, problem`` for each change that does not fit the row it names.

    * ``image``    an insert or update without after image, an update or delete without before image
    * ``missing``  the before image's key has no row
    * ``differs``  the before image equals no row of its key
    * ``exists``   the key that an insert or a key-changing update brings in has a row already

    A key has its rows of ``table`` until a change names it, then that change's
    after image, or none if that image has another key.  Changes with an
    ``image`` problem leave all rows as they are.
    """
    old, new = F.col(f"before.{key}"), F.col(f"after.{key}")
    lacks = ((F.col("op").isin("I", "U") & F.col("after").isNull())
             | (F.col("op").isin("U", "D") & F.col("before").isNull()))
    alone = changes.select("change_id", F.when(lacks, 0).when(F.col("before").isNotNull() & old.isNull(), 1)
                           .alias("code")).filter("code IS NOT NULL")

    named = (changes.filter(~lacks)
             .withColumn("_k", F.explode(F.array_distinct(F.array_compact(F.array(old, new)))))
             .withColumn("_left", F.struct(F.when(new == F.col("_k"), F.col("after")).alias("row"))))
    met = cut(last_before(named, "_k", "change_id", F.col("_left"), "_met", width).drop("_left"))
    # Only the first change of a key meets rows of the table.
    rows = table.select(F.col(key).alias("_k"), F.struct(*table.columns).alias("_row"))
    stored = (met.filter("_met IS NULL").select("_k", "change_id", "before").join(rows, "_k")
              .groupBy("_k", "change_id").agg(F.max(F.col("before").eqNullSafe(F.col("_row"))).alias("_same")))
    untouched = F.col("_met").isNull()
    exists = F.when(untouched, F.col("_same").isNotNull()).otherwise(F.col("_met.row").isNotNull())
    same = F.when(untouched, F.col("_same")).otherwise(F.col("before").eqNullSafe(F.col("_met.row")))
    is_old, is_new = old.eqNullSafe(F.col("_k")), new.eqNullSafe(F.col("_k"))
    brings = is_new & ((F.col("op") == "I") | ((F.col("op") == "U") & ~is_old))
    judged = (met.join(stored, ["_k", "change_id"], "left")
              .select("change_id", F.when(is_old & ~exists, 1).when(is_old & ~same, 2).when(brings & exists, 3)
                      .alias("code")).filter("code IS NOT NULL"))
    return (alone.unionByName(judged).groupBy("change_id").agg(F.min("code").alias("code"))
            .select("change_id", F.get(F.array(*map(F.lit, PROBLEMS)), F.col("code")).alias("problem")))
