"""Groups of near-duplicate documents by the similarity of their word shingles.

One hash function orders all shingles.  A document keeps its smallest hashes,
cut into narrow ranges, and its sketch: a fingerprint of the smallest hash in
each of 64 ranges.

1. Documents with equal shingle sets become one.
2. Each range's retained values, taken together, are the key of an inverted
   list.  Similar documents agree in some range; a passage that thousands of
   otherwise different documents share seldom fills one.  Short documents
   leave most ranges empty; pairs of their smallest hashes are the keys instead.
3. Within a list, the union of two sketches estimates the similarity; unlikely
   pairs stop there.
4. The full shingle sets of the remaining pairs decide.

Each document of a list is first tried with only one partner, and in a long
list it is compared with a few unlike ones only, so that a group of n near copies
costs about n comparisons and not n * n.  Lists are then read again for likely
pairs that are not in the same component yet; a long one is dealt to tasks in
blocks.  Documents that such pairs connect are compared in bounded blocks, and a
block returns only as many links as connect its components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowkeeper.llm.common import read
from rowkeeper.llm.text import mix, slices, span_hashes, words
from rowkeeper.operators.components import components, least_neighbours
from rowkeeper.session import cut

#: Documents are linked when 100 * shared shingles >= PERCENT * all shingles of both.
PERCENT = 80
#: Hash ranges whose values are retained.  A pair right at the threshold agrees in none of them
#: with a probability of at most 3e-8, a more similar one far more seldom.
RANGES = 40
#: Sets of up to this size would fill too few ranges for that.  Links from them are found by pairs of small hashes.
SHORT = 57
#: Set sizes are classed by powers of this; linked documents are at most one class apart.
CLASS = 1.5
#: Standard errors that an estimate may lie below the threshold.
ERRORS = 6
#: Rows of a long list that are compared at a time.
BLOCK = 1024

#: Ranges of the first sketch, and of the finer one that pairs between groups must pass too.
COARSE, FINE = 64, 512

SKETCH = ["s0", "s1", "s2", "s3"]


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, ascending: text ``i`` has ``hashes[bounds[i]:bounds[i + 1]]``.

    Words are lower-cased (A-Z).  A text with fewer words than ``width`` has
    one shingle, all of its words.
    """
    found = words(column, lower=True)
    n_words = np.diff(found.bounds)
    text = np.repeat(np.arange(len(n_words)), n_words)
    at = np.arange(len(text))
    full = (at + width <= found.bounds[text + 1]) | (at == found.bounds[text])
    starts = at[full]
    hashes = span_hashes(found.hashes, starts, np.minimum(starts + width, found.bounds[text[full] + 1]))
    bounds = np.searchsorted(starts, found.bounds)
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        hashes[first:last].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[bounds[:-1][np.diff(bounds) > 0]] = True
    return np.append(0, np.cumsum(new))[bounds], hashes[new]


def _sketches(text: np.ndarray, hashes: np.ndarray, n_texts: int, ranges: int) -> np.ndarray:
    """A row of 64-bit words for each text: a fingerprint of 4 bits for each range, 0 where it is empty."""
    place = text * ranges + (hashes >> np.uint64(65 - ranges.bit_length())).astype(np.int64)
    least = np.flatnonzero(np.append(True, place[1:] != place[:-1])[:len(place)])
    prints = np.zeros(n_texts * ranges, np.uint8)
    prints[place[least]] = 1 + (hashes[least] >> np.uint64(20)) % np.uint64(15)
    prints = prints.reshape(n_texts, ranges)
    return (prints[:, 0::2] | prints[:, 1::2] << 4).copy().view("<u8")


def _short_keys(hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, list key) for each pair of the smallest hashes of each text that a set of up to ``SHORT`` can be linked with.

    Linked sets share at least PERCENT % of either.  So at most the rest comes
    before the two smallest shared hashes, and both sets have that pair.
    """
    out = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    heads = np.cumsum(sizes) - sizes
    # Smaller sets are linked with equal ones only.
    for size in range(-(-PERCENT // (100 - PERCENT)), 100 * SHORT // PERCENT + 1):
        of_size = np.flatnonzero(sizes == size)
        if len(of_size):
            i, j = np.triu_indices(size + (-PERCENT * size // 100) + 2, 1)
            at = heads[of_size, None]
            out.append((np.repeat(of_size, len(i)), mix(mix(hashes[at + i]) + hashes[at + j]).ravel()))
    return tuple(map(np.concatenate, zip(*out)))


def _keys(text: np.ndarray, hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, list key) for each retained range of each text, empty ranges aside, and for the pairs of short texts.

    A text also gets the ranges of the next size class if a linked text can be in it.
    """
    out = [_short_keys(hashes, sizes)]
    own = np.floor(np.log(np.maximum(sizes, 1)) / np.log(CLASS) + 1e-9).astype(np.int64)
    for size_class, in_class in ((own, sizes > SHORT), (own + 1, (sizes > SHORT) & (100 * sizes >= PERCENT * CLASS ** (own + 1) - 1e-6))):
        # Linked sets of this class differ in fewer shingles than it has ranges.
        n_ranges = np.floor(2 * (100 - PERCENT) / (100 + PERCENT) * CLASS ** (size_class + 1)).astype(np.uint64) + np.uint64(1)
        part = ((hashes >> np.uint64(32)) * n_ranges[text] >> np.uint64(32)).astype(np.int64)
        use = np.flatnonzero(in_class[text] & (part < RANGES))
        if len(use):
            place = text[use] * RANGES + part[use]
            first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
            values = np.add.reduceat(mix(hashes[use]), first)
            owner = text[use[first]]
            label = (size_class[owner] * RANGES + part[use[first]]).astype(np.uint64)
            out.append((owner, mix(values ^ mix(label))))
    return tuple(map(np.concatenate, zip(*out)))


def _lists(values: np.ndarray, owner: np.ndarray, n: int) -> pa.Array:
    order = np.argsort(owner, kind="stable")
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner[order], np.arange(n + 1)), pa.int32()),
                                    pa.array(values[order].view(np.int64)))


def describe(docs: DataFrame, width: int) -> DataFrame:
    """``id, n_shingles, set_a, set_b, keys, s0..s3`` for every document.

    ``set_a`` and ``set_b`` are equal for equal shingle sets.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                bounds, hashes = shingle_sets(part.column("text"), width)
                sizes = np.diff(bounds)
                text = np.repeat(np.arange(len(sizes)), sizes)
                sums = [np.append(np.uint64(0), np.cumsum(mix(hashes ^ np.uint64(salt)))) for salt in (1, 2)]
                sketch = _sketches(text, hashes, len(sizes), COARSE)
                owner, keys = _keys(text, hashes, sizes)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()),
                     *(pa.array((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64)) for s in sums),
                     _lists(keys, owner, len(sizes)), *(pa.array(sketch[:, i].copy().view(np.int64)) for i in range(4))],
                    ["id", "n_shingles", "set_a", "set_b", "keys", *SKETCH])

    return docs.select("doc_id", "text").mapInArrow(
        run, "id bigint, n_shingles bigint, set_a bigint, set_b bigint, keys array<bigint>, "
             + ", ".join(f"{s} bigint" for s in SKETCH))


_ONES = np.uint64(0x1111111111111111)


def _any_bit(x: np.ndarray) -> np.ndarray:
    """1 in each 4-bit place of ``x`` that is not 0."""
    x = x | x >> np.uint64(1)
    return (x | x >> np.uint64(2)) & _ONES


def _likely(sketch: np.ndarray, sizes: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Whether rows ``i`` and ``j`` can be linked, judging by set sizes and the union of their sketches.

    The ranges filled by either sketch are a sample of the union of both sets,
    drawn without replacement; for small sets it is nearly all of it.
    """
    fits = 100 * np.minimum(sizes[i], sizes[j]) >= PERCENT * np.maximum(sizes[i], sizes[j])
    i, j = i[fits], j[fits]
    filled, equal = np.zeros(len(i), np.int64), np.zeros(len(i), np.int64)
    for k in range(sketch.shape[1]):
        a, b = sketch[i, k], sketch[j, k]
        either = _any_bit(a | b)
        filled += np.bitwise_count(either)
        equal += np.bitwise_count(either & ~_any_bit(a ^ b))
    share = PERCENT / 100
    union = (sizes[i] + sizes[j]) / (1 + share)
    unseen = np.clip(1 - filled / np.maximum(union, 1), 0.05, 1)
    fits[fits] = equal >= share * filled - ERRORS * np.sqrt(share * (1 - share) * filled * unseen)
    return fits


def _pairs_in_lists(heads: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers (i < j) of all pairs within each list, in bounded portions."""
    for length in np.unique(lengths[lengths > 1]).tolist():
        at = heads[lengths == length]
        if length <= BLOCK:
            i, j = np.triu_indices(length, 1)
            step = max(1, BLOCK * BLOCK // len(i))
            for k in range(0, len(at), step):
                yield ((at[k:k + step, None] + i).ravel(), (at[k:k + step, None] + j).ravel())
            continue
        for head in at.tolist():
            for a in range(0, length, BLOCK):
                for b in range(a, length, BLOCK):
                    i, j = np.meshgrid(np.arange(a, min(a + BLOCK, length)), np.arange(b, min(b + BLOCK, length)), indexing="ij")
                    yield head + i[i < j], head + j[i < j]


def _whole_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by ``key`` so that each holds whole lists."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(batch.schema.get_field_index("key")).to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if last or (held and held[-1].column("key")[-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)]).combine_chunks().to_batches()[0]
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def _columns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sketches and set sizes of the rows, and the first row and the length of each list."""
    keys, sizes = batch.column("key").to_numpy(), batch.column("n_shingles").to_numpy()
    sketch = np.stack([batch.column(s).to_numpy().view(np.uint64) for s in SKETCH], 1)
    heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return sketch, sizes, heads, np.diff(np.append(heads, len(keys)))


def _likely_pairs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    sketch, sizes, heads, lengths = _columns(batch)
    for i, j in _pairs_in_lists(heads, lengths):
        fits = _likely(sketch, sizes, i, j)
        yield i[fits], j[fits]


def _to_representatives(sketch: np.ndarray, sizes: np.ndarray, rows: np.ndarray, partner: np.ndarray, paired: np.ndarray) -> None:
    """Find partners in one long list, comparing each row with up to ``BLOCK`` unlike ones only.

    A row without a likely partner becomes a representative.  Those that are still
    alone in the end are compared with all rows, so that the same rows are paired as
    in a full comparison.  If there are too many representatives, all rows count
    as paired, for a later, full comparison.
    """
    chosen = rows[:0]
    for first in range(0, len(rows), BLOCK):
        block = rows[first:first + BLOCK]
        for others in (chosen, block):
            alone = block[partner[block] == len(partner)]
            i, j = (x.ravel() for x in np.meshgrid(others, alone, indexing="ij"))
            i, j = i[i < j], j[i < j]
            fits = _likely(sketch, sizes, i, j)
            np.minimum.at(partner, j[fits], i[fits])
            paired[i[fits]] = paired[j[fits]] = True
        chosen = np.append(chosen, block[partner[block] == len(partner)])[:BLOCK]
    if len(chosen) == BLOCK:
        paired[rows] = True
        return
    alone = chosen[~paired[chosen]]
    for first in range(0, len(rows), BLOCK):
        i, j = (x.ravel() for x in np.meshgrid(rows[first:first + BLOCK], alone, indexing="ij"))
        i, j = i[i != j], j[i != j]
        fits = _likely(sketch, sizes, i, j)
        paired[i[fits]] = paired[j[fits]] = True


def _first_partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The members of each list that have a likely partner, with the first one before them or NULL."""
    for batch in _whole_lists(batches):
        sketch, sizes, heads, lengths = _columns(batch)
        partner = np.full(len(batch), len(batch))
        paired = np.zeros(len(batch), bool)
        short = lengths <= BLOCK
        for i, j in _pairs_in_lists(heads[short], lengths[short]):
            fits = _likely(sketch, sizes, i, j)
            np.minimum.at(partner, j[fits], i[fits])
            paired[i[fits]] = paired[j[fits]] = True
        for head, length in zip(heads[~short].tolist(), lengths[~short].tolist()):
            _to_representatives(sketch, sizes, np.arange(head, head + length), partner, paired)
        kept = np.flatnonzero(paired)
        first = partner[kept]
        ids = batch.column("id").take(pa.array(np.where(first == len(batch), 0, first), mask=first == len(batch)))
        part = batch.take(pa.array(kept))
        yield pa.RecordBatch.from_arrays([*part.columns, ids], [*part.schema.names, "partner"])


def _merge(parent: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Bring the trees of rows ``i`` and ``j`` together; every row points to its root before and after."""
    while True:
        a, b = parent[i], parent[j]
        apart = a != b
        if not apart.any():
            return
        np.minimum.at(parent, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (parent[parent] != parent).any():
            parent[:] = parent[parent]


def _open_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Connect rows whose link is still open: of different components, not tried yet, likely by the finer sketch too."""
    for batch in _whole_lists(batches):
        fine = np.frombuffer(b"".join(batch.column("fine").to_pylist()), "<u8").reshape(len(batch), -1)
        sizes = batch.column("n_shingles").to_numpy()
        ids, component = batch.column("id").to_numpy(), batch.column("component").to_numpy()
        partner = batch.column("partner").fill_null(-1).to_numpy()
        parent = np.arange(len(batch))
        for i, j in _likely_pairs(batch):
            is_open = np.flatnonzero((component[i] != component[j]) & (partner[j] != ids[i]))
            is_open = is_open[_likely(fine, sizes, i[is_open], j[is_open])]
            _merge(parent, i[is_open], j[is_open])
        moved = np.flatnonzero(parent != np.arange(len(batch)))
        yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[parent[moved]])], ["a", "b"])


def _links_in_block(table: pa.Table) -> pa.Table:
    """Links that connect the components of a block as far as similar documents do, fewer than it has components."""
    table = table.combine_chunks()
    sets = table.column("shingles").combine_chunks()
    sets = sets.chunk(0) if isinstance(sets, pa.ChunkedArray) else sets
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    ids, component, block = (table.column(c).to_numpy() for c in ("id", "component", "block"))
    symbols = np.unique(sets.flatten().to_numpy(), return_inverse=True)[1]
    heads = np.cumsum(sizes) - sizes
    present = np.zeros(len(symbols) and int(symbols.max()) + 1, np.int64)
    within = len(np.unique(block)) == 1
    first = np.unique(component, return_index=True, return_inverse=True)
    start = first[1][first[2]]
    parent = start.copy()
    for i in range(len(ids)):
        apart = (parent != parent[i]) & (within | (block != block[i]))
        if not apart.any():
            continue
        own = symbols[heads[i]:heads[i] + sizes[i]]
        present[own] = 1
        shared = np.add.reduceat(present[symbols], heads)
        present[own] = 0
        near = np.flatnonzero(apart & (100 * shared >= PERCENT * (sizes + sizes[i] - shared)))
        _merge(parent, np.full(len(near), i), near)
    moved = np.flatnonzero((start == np.arange(len(ids))) & (parent != start))
    return pa.table({"a": ids[moved], "b": ids[parent[moved]]})


def _remaining_links(groups: DataFrame, found: DataFrame, sets: DataFrame) -> DataFrame:
    """Exact links between the ``component``s of ``found`` within each group (``id, component``) of open links.

    Every two documents of a group meet in a task: those of a large group are
    dealt to blocks, and each two blocks are compared on their own.
    """
    blocks = (groups.groupBy(F.col("component").alias("part")).agg(F.count(F.lit(1)).alias("n"))
              .select("part", F.ceil(F.col("n") / BLOCK).cast("int").alias("n_blocks")))
    rows = (groups.withColumnRenamed("component", "part").join(blocks, "part")
            .withColumn("block", F.pmod(F.hash("id"), "n_blocks"))
            .join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
            # Every two blocks share a task, and each block has one of its own for the pairs within it.
            .select("part", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                    "id", "component", "block"))
    return (rows.join(sets.select("id", "shingles"), "id")
            .groupBy("part", "low", "high").applyInArrow(_links_in_block, "a bigint, b bigint"))


def _in_block_pairs(lists: DataFrame) -> DataFrame:
    """Replace each list of several blocks by one for every two of them, under a ``key`` of its own."""
    block = F.pmod(F.hash("id"), F.col("n_blocks"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("n_blocks") - 1),
                        lambda other: F.xxhash64("key", F.least(block, other), F.greatest(block, other)))
    return (lists.withColumn("key", F.explode(F.when(F.col("n_blocks") > 1, pairs).otherwise(F.array("key"))))
            .drop("n_blocks"))


def _sets(docs: DataFrame, width: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                bounds, hashes = shingle_sets(part.column("text"), width)
                sets = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes.view(np.int64)))
                fine = _sketches(np.repeat(np.arange(len(part)), np.diff(bounds)), hashes, len(part), FINE)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), sets, pa.array([row.tobytes() for row in fine], pa.binary())],
                    ["id", "shingles", "fine"])

    return docs.select("doc_id", "text").mapInArrow(run, "id bigint, shingles array<bigint>, fine binary")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""
    a, b = (sets.select(F.col("id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.distinct().join(a, "a").join(b, "b")
            .filter(100 * shared >= PERCENT * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b"))


def near_duplicate_groups(docs: DataFrame, width: int = 5) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    ``component_id`` is the smallest doc_id that links lead to, its own
    included; that document is kept.  A text without words is linked with
    nothing.  Rows that repeat a doc_id count as one document with all their
    texts.  A row with a NULL doc_id is kept and no group gets its name.
    """
    described = cut(describe(docs, width))
    same_set = ["set_a", "set_b", "n_shingles"]
    # Grouped on one column more than the join below uses, so that the join can split a hot set.
    classes = cut(described.filter("n_shingles > 0 AND id IS NOT NULL").groupBy(*same_set, F.pmod("set_a", F.lit(2)).alias("_h"))
                  .agg(F.min_by(F.struct("id", "keys", *SKETCH), "id").alias("least"))
                  .select(*same_set, "least.*"))
    members = classes.select(F.explode("keys").alias("key"), "id", "n_shingles", *SKETCH)
    fields = "key bigint, id bigint, n_shingles bigint, " + ", ".join(f"{s} bigint" for s in SKETCH)
    listed = cut(members.repartition("key").sortWithinPartitions("key", "id")
                 .mapInArrow(_first_partners, f"{fields}, partner bigint"))
    involved = listed.select(F.col("id").alias("doc_id")).distinct()
    sets = cut(_sets(docs.join(involved, "doc_id", "left_semi"), width))
    tried = listed.filter("partner IS NOT NULL").select(F.col("id").alias("a"), F.col("partner").alias("b"))
    links = cut(_confirmed(tried, sets))
    found = least_neighbours(links)
    labelled = cut(listed.join(found, "id", "left").withColumn("component", F.coalesce("component", "id")))
    mixed = (labelled.groupBy("key", F.pmod("key", F.lit(2)).alias("_h"))
             .agg(F.min("component").alias("x"), F.max("component").alias("y"), F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("n_blocks"))
             .filter("x < y").select("key", "n_blocks"))
    rest = (_in_block_pairs(labelled.join(mixed, "key")).join(sets.select("id", "fine"), "id")
            .repartition("key").sortWithinPartitions("key", "id").mapInArrow(_open_pairs, "a bigint, b bigint"))
    found = components(links.union(_remaining_links(components(rest), found, sets)))
    named = (classes.select(*same_set, "id").join(found, "id", "left")
             .select(*same_set, F.coalesce("component", "id").alias("component")))
    return (described.select("id", *same_set).join(named, same_set, "left")
            .select(F.col("id").alias("doc_id"), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, width: int = 5) -> DataFrame:
    """One row of each group of near duplicates, with all its columns.

    Texts are grouped, whatever their doc_ids.  Of a group, the row with the
    least doc_id stays, a missing one counting as the largest; of several such
    rows the one whose text has the least hash, and one of them if that row is
    repeated.  Texts without words stay.
    """
    named = docs.withColumn("_name", F.xxhash64("text"))
    groups = (near_duplicate_groups(named.select(F.col("_name").alias("doc_id"), "text"), width).filter("n_shingles > 0")
              .select(F.col("doc_id").alias("_name"), F.col("component_id").alias("_group")).distinct())
    rows = cut(named.groupBy("_name", F.col("doc_id").alias("_id")).agg(F.count(F.lit(1)).alias("_n")).join(groups, "_name"))
    rank = F.struct(F.col("_id").isNull().alias("missing"), "_id", "_name")
    # Grouped on one column more than the join uses, so that the join can split a large group.
    best = rows.groupBy("_group", F.pmod("_group", F.lit(2)).alias("_h")).agg(F.min(rank).alias("_best")).drop("_h")
    several = cut(rows.join(best, "_group").withColumn("_kept", rank.eqNullSafe(F.col("_best"))).filter("NOT _kept OR _n > 1")
                  .select(F.col("_name").alias("_text"), "_id", "_kept"))
    same = (F.col("_name") == F.col("_text")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    left = named.join(several, same, "left_anti")
    repeated = several.filter("_kept")
    if not repeated.isEmpty():
        left = left.unionByName(named.join(repeated, same, "left_semi").dropDuplicates(["_name"]))
    return left.select(docs.columns)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of near duplicates, by pairs of words."""
    return near_duplicate_groups(read(spark, root, "documents"), width=2)
