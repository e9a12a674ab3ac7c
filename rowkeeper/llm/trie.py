"""A trie over conversations: every beginning that conversations share, found once.

Conversations are strings of turns.  Their compacted trie has a node where
conversations part or end; all turns between two nodes form one edge.  It is
stored as a table (a z-fast trie): each node is found under the hash of one
beginning, its handle, whose length is the number in the edge's range of
depths that is divisible by the highest power of two.

Conversations are inserted in batches.  A binary search over such lengths
finds where each one leaves the trie, in a number of steps that grows with the
logarithm of its length.  Only the turns after that point and the edges that
are left halfway are then grouped into new nodes.

All steps are joins and sums over slim rows (hashes, not texts).  One very long
conversation, and a beginning that most conversations share, are spread over
many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowkeeper.operators.numbering import number_rows
from rowkeeper.operators.scan import last_before
from rowkeeper.session import cut

#: Conversations are dealt to this many batches by their id.
BATCHES = 2
#: Turns of one conversation, and ids that end in one node, that a task handles at a time.
CHUNK = 1 << 16

_HALVES = ["h0", "h1", "h2", "h3"]


def _name(depth: Column, sums: list[Column]) -> Column:
    """16 bytes that stand for a beginning: its length and the sums of its turns' hashes."""
    return F.unhex(F.md5(F.concat_ws(",", depth.cast("string"), *(s.cast("string") for s in sums)).cast("binary")))


def _root() -> Column:
    return _name(F.lit(0), [F.lit(0)] * 4)


def prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, prefix, before, n_bytes, own_bytes`` for each turn.

    ``prefix`` names the turns up to this one, ``before`` those up to the last
    one, and ``n_bytes`` sums their text.  Turns follow each other by ``turn``
    (NULL first); equal ones by role, then by a digest.  A NULL role or text is empty.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    slim = turns.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", role.alias("role"), F.octet_length(text).cast("bigint").alias("own_bytes"),
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))).alias("digest"))
    placed = number_rows(slim, ["conv_id", "turn", "role", "digest"], "at")
    first = placed.groupBy("conv_id").agg(F.min("at").alias("start"))
    depth = (F.col("at") - F.col("start") + 1).cast("int")
    rows = placed.join(first, "conv_id").select("conv_id", depth.alias("depth"), "own_bytes", "digest")
    halves = [part for salt in (1, 2) for h in [F.xxhash64(F.lit(salt), "depth", "digest")]
              for part in (h.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(h, 32))]
    rows = rows.select("conv_id", "depth", F.floor((F.col("depth") - 1) / CHUNK).alias("chunk"), "own_bytes",
                       *(h.alias(name) for h, name in zip(halves, _HALVES)))
    summed = [*_HALVES, "own_bytes"]
    earlier = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("conv_id", "chunk").agg(*(F.sum(c).alias(c) for c in summed))
               .select("conv_id", "chunk", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in summed)))
    within = Window.partitionBy("conv_id", "chunk").orderBy("depth")
    total = {c: F.sum(c).over(within) + F.col(f"{c}_before") for c in summed}
    return cut(rows.join(offsets, ["conv_id", "chunk"])
               .select("conv_id", "depth", "own_bytes", *_HALVES, *(t.alias(f"{c}_sum") for c, t in total.items()))
               .select("conv_id", "depth", _name(F.col("depth"), [F.col(f"{h}_sum") for h in _HALVES]).alias("prefix"),
                       _name(F.col("depth") - 1, [F.col(f"{h}_sum") - F.col(h) for h in _HALVES]).alias("before"),
                       F.col("own_bytes_sum").alias("n_bytes"), "own_bytes"))


def _two_fattest(low: str, high: str) -> Column:
    """The number in (low, high] that the highest power of two divides."""
    bits = f"(length(bin({low} ^ {high})) - 1)"
    return F.expr(f"CASE WHEN {low} < {high} THEN shiftleft(shiftright({high}, {bits}), {bits}) END")


def locate(trie: DataFrame, rows: DataFrame, convs: DataFrame, longest: int) -> DataFrame:
    """``conv_id, length, known, edge``: where each conversation of ``conv_id, length`` leaves the trie.

    ``known`` is the depth of the last node on its way, ``edge`` the node that
    it has on its way next but does not reach, NULL if there is none.
    """
    at = rows.select("conv_id", F.col("depth").alias("probe"), "prefix")
    handles = trie.select(F.col("handle").alias("prefix"), F.struct("depth", "node", "above").alias("found"))
    state = convs.select("conv_id", "length", F.lit(0).alias("low"), F.col("length").alias("high"),
                         F.lit(None).cast(handles.schema["found"].dataType).alias("last"))
    for _ in range(longest.bit_length() + 1):
        hit = F.col("found").isNotNull()
        state = (state.withColumn("probe", _two_fattest("low", "high"))
                 .join(at, ["conv_id", "probe"], "left").join(handles, "prefix", "left")
                 .select("conv_id", "length", F.when(hit, F.least("found.depth", "high")).otherwise(F.col("low")).alias("low"),
                         F.when(hit | F.col("probe").isNull(), F.col("high")).otherwise(F.col("probe") - 1).alias("high"),
                         F.coalesce("found", "last").alias("last")))
    # The last node found may itself be the one that is not reached.
    ends = state.withColumn("probe", F.col("last.depth")).join(at, ["conv_id", "probe"], "left")
    known = F.coalesce(F.when(F.col("prefix") == F.col("last.node"), F.col("last.depth")).otherwise(F.col("last.above")), F.lit(0))
    branches = trie.select(F.col("branch").alias("prefix"), F.col("node").alias("edge"))
    return cut(ends.select("conv_id", "length", known.alias("known")).withColumn("probe", F.col("known") + 1)
               .join(at, ["conv_id", "probe"], "left").join(branches, "prefix", "left")
               .select("conv_id", "length", "known", "edge"))


def insert(trie: DataFrame | None, rows: DataFrame, convs: DataFrame, longest: int) -> DataFrame:
    """The trie with the conversations ``conv_id, length`` added.

    A node has its ``depth``, its name ``node``, the depth ``above`` and the name
    ``parent`` of the node before it, the names ``branch`` and ``handle`` of two
    beginnings on its edge, one conversation ``conv_id`` that passes it, and
    the text up to it and to its parent, ``n_bytes`` and ``bytes_above``.
    """
    if trie is None:
        found = convs.select("conv_id", "length", F.lit(0).alias("known"))
        old = None
    else:
        found = locate(trie, rows, convs, longest)
        old = trie.join(found.select(F.col("edge").alias("node")).filter("node IS NOT NULL").distinct(), "node", "left_semi")
    beyond = (rows.join(found.filter("known < length"), "conv_id").filter("depth > known")
              .select("conv_id", "depth", "known", "prefix", "before", "n_bytes", (F.col("depth") == F.col("length")).alias("stop")))
    if old is not None:
        beyond = beyond.unionByName(
            old.select("conv_id", F.col("above").alias("known"), F.col("depth").alias("length"),
                       F.explode(F.sequence(F.col("above") + 1, "depth")).alias("depth"))
            .join(rows, ["conv_id", "depth"])
            .select("conv_id", "depth", "known", "prefix", "before", "n_bytes", (F.col("depth") == F.col("length")).alias("stop")))
    beyond = cut(beyond)
    places = beyond.groupBy("prefix", "before").agg(F.min("conv_id").alias("passer"), F.max("stop").alias("stop"))
    forks = places.groupBy(F.col("before").alias("prefix")).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("prefix", F.lit(True).alias("fork"))
    nodes = places.join(forks, "prefix", "left").filter("stop OR fork").select("prefix", "passer")
    # A node's parent is the last node before it on the way of one conversation.
    on_way = last_before(beyond.join(nodes, "prefix"),
                         "conv_id", "depth", F.col("depth"), "last", CHUNK)
    new = (on_way.filter(F.col("conv_id") == F.col("passer"))
           .select("conv_id", "depth", F.col("prefix").alias("node"), "n_bytes",
                   F.greatest(F.coalesce("last", F.lit(0)), "known").alias("above")))
    branch = rows.select("conv_id", (F.col("depth") - 1).alias("above"), F.col("prefix").alias("branch"),
                         F.col("before").alias("parent"), (F.col("n_bytes") - F.col("own_bytes")).alias("bytes_above"))
    handle = rows.select("conv_id", F.col("depth").alias("probe"), F.col("prefix").alias("handle"))
    new = (new.join(branch, ["conv_id", "above"]).withColumn("probe", _two_fattest("above", "depth"))
           .join(handle, ["conv_id", "probe"]).drop("probe"))
    return cut(new if trie is None else trie.join(old.select("node"), "node", "left_anti").unionByName(new))


def build(rows: DataFrame, batches: int = BATCHES) -> DataFrame:
    """The trie of all conversations in ``rows``, inserted batch by batch."""
    convs = cut(rows.groupBy("conv_id").agg(F.max("depth").alias("length")))
    longest = convs.agg(F.max("length")).first()[0] or 0
    trie = None
    for batch in range(batches):
        trie = insert(trie, rows, convs.filter(F.pmod(F.xxhash64("conv_id"), F.lit(batches)) == batch), longest)
    return trie


def _id_hashes(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: the SHA-256 of the ascending, comma-joined conv_ids that end in each node.

    Ids are joined in chunks in parallel; a node's hash is then fed chunk by chunk.
    """
    chunks = (ends.groupBy("node", F.floor(F.col("conv_id") / CHUNK).alias("chunk"))
              .agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for name, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if name == node:
                    state.update(b",")
                else:
                    if node is not None:
                        done.append((node, state.hexdigest()))
                    node, state = name, hashlib.sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], t) for i, t in ((0, pa.binary()), (1, pa.string()))],
                                             ["node", "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [state.hexdigest()]})

    return (chunks.repartition("node").sortWithinPartitions("node", "chunk").select("node", "ids")
            .mapInArrow(run, "node binary, ends_sha256 string"))


def _subtree_sums(nodes: DataFrame) -> DataFrame:
    """Add up each node's figures over all nodes below it.

    In each round a node passes its sums to the node twice as far above as in
    the round before, so the rounds grow with the logarithm of the depth.
    """
    figures = {"members": F.sum, "least": F.min, "leaves": F.sum, "text": F.sum, "edges": F.sum}
    state = nodes.withColumn("up", F.col("parent"))
    while not state.filter("up IS NOT NULL").isEmpty():
        passed = (state.filter("up IS NOT NULL").groupBy(F.col("up").alias("node"))
                  .agg(*(f(c).alias(f"{c}_below") for c, f in figures.items())))
        above = state.select(F.col("node").alias("up"), F.col("up").alias("next"))
        add = lambda c: F.least(c, f"{c}_below") if c == "least" else F.col(c) + F.coalesce(f"{c}_below", F.lit(0))
        state = cut(state.join(passed, "node", "left").join(above, "up", "left")
                    .select(*(add(c).alias(c) if c in figures else c for c in nodes.columns), F.col("next").alias("up")))
    return state.drop("up")


def prefix_tree(turns: DataFrame, convs: DataFrame | None = None, batches: int = BATCHES) -> DataFrame:
    """Every distinct beginning of the conversations in ``conv_id, turn, role, text``, the empty one included.

    ``conv_id`` is the least conversation that begins so, ``depth`` the number
    of turns, ``parent_conv_id`` that of the beginning one turn shorter,
    ``n_convs`` how many conversations begin so, ``n_children`` how many
    beginnings are one turn longer, ``n_leaves`` how many of the longer ones
    (or itself) no turn follows.  ``saved_tokens`` is the text, in bytes, that
    storing each beginning once would save from here on.  ``ends_sha256``
    hashes the conversations that are complete here.

    ``convs`` may name conversations without turns.  Rows without a conv_id
    are left out; repeated turns are turns of their own.  No conversation
    gives no row.
    """
    rows = prefixes(turns)
    trie = build(rows, batches)
    ends = (rows.groupBy("conv_id").agg(F.max_by("prefix", "depth").alias("node"), F.max("n_bytes").alias("text")))
    if convs is not None:
        ends = (convs.filter("conv_id IS NOT NULL").select("conv_id").distinct().join(ends, "conv_id", "full")
                .select("conv_id", F.coalesce("node", _root()).alias("node"), F.coalesce("text", F.lit(0)).alias("text")))
    ends = cut(ends)
    ended = ends.groupBy("node").agg(F.count(F.lit(1)).alias("members"), F.min("conv_id").alias("least"), F.sum("text").alias("text"))
    children = trie.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("children"))
    top = ends.limit(1).select(
        _root().alias("node"), F.lit(0).alias("depth"), F.lit(-1).alias("above"), F.lit(None).cast("binary").alias("parent"),
        F.lit(None).cast("bigint").alias("conv_id"), F.lit(0).cast("bigint").alias("n_bytes"), F.lit(0).cast("bigint").alias("bytes_above"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    nodes = cut(trie.select(top.columns).unionByName(top).join(ended, "node", "left").join(children, "node", "left")
                .select("*", F.col("children").isNull().cast("bigint").alias("leaves"), (F.col("n_bytes") - F.col("bytes_above")).alias("edges"))
                .withColumns({"members": count("members"), "text": count("text"), "children": count("children")}))
    nodes = _subtree_sums(nodes)
    parents = nodes.select(F.col("node").alias("parent"), F.col("least").alias("least_above"))
    nodes = nodes.join(parents, "parent", "left").join(_id_hashes(ends), "node", "left")
    # Expand the edges: one row for each turn on them.
    places = nodes.withColumn("length", F.col("depth")).withColumn("depth", F.explode(F.sequence(F.col("above") + 1, "length")))
    passed = rows.select("conv_id", "depth", (F.col("n_bytes") - F.col("own_bytes")).alias("earlier"))
    inner = F.col("depth") < F.col("length")
    earlier = F.coalesce("earlier", F.lit(0))
    # All text of the members from here on, less each later turn's text once.
    saved = F.col("text") - F.col("members") * earlier - (F.col("edges") - (earlier - F.col("bytes_above")))
    return (places.join(passed, ["conv_id", "depth"], "left")
            .select(F.col("least").alias("conv_id"), F.col("depth").cast("bigint").alias("depth"),
                    F.when(F.col("depth") == F.col("above") + 1, F.col("least_above")).otherwise(F.col("least")).alias("parent_conv_id"),
                    F.col("members").alias("n_convs"), F.when(inner, F.lit(1)).otherwise(F.col("children")).cast("bigint").alias("n_children"),
                    F.col("leaves").alias("n_leaves"), saved.alias("saved_tokens"),
                    F.when(~inner & F.col("ends_sha256").isNotNull(), F.col("ends_sha256"))
                    .otherwise(F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
