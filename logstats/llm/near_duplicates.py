"""Near-duplicate documents by their five-word shingles, with a chosen-path similarity join.

Every set of shingles gets a sketch of minwise hashes. In each of several trees, sets that agree in two minwise
hashes share a node; nodes with many sets branch on further hashes, chosen by the path that led there, until they are small.
Small nodes are compared exhaustively: first by sketch, then by the full sets. Confirmed links are joined to connected groups.

A node that hardly shrinks when it branches holds sets that are much alike. Such a node is dealt at random into units of limited size: each set has
links to a good part of the others, so it meets some of them in its unit, and every tree deals anew.

Branching and dealing out part some linked sets. All sets that start in a large node therefore go through an exact join afterwards: of two linked sets,
each has one of the other's shingles among its rarest ones. Sets that share such a shingle and are not in one group yet are compared by their full sets,
so no link is lost in a large node, whatever its size.

Recall: two sets at the threshold of 0.75 start in a common node with a probability of over 0.9999, and more similar ones with a higher one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logstats.config import materialize
from logstats.llm.key_filter import key_filter
from logstats.llm.stored import store_table
from logstats.llm.texts import map_texts
from logstats.llm.word_hashes import LOWER, WHITE_SPACE, byte_table, mix, word_bounds, word_hashes

SHINGLE = 5
#: Minwise hashes in a sketch, and trees; each tree starts with two hashes of its own.
HASHES, TREES = 40, 14
#: Nodes of up to UNIT sets are compared exhaustively. Larger ones branch, on LEVELS levels at most, unless a branch keeps more than the share
#: ALIKE of its node's sets.
UNIT, LEVELS, ALIKE = 512, 16, 0.6
#: Shingles are counted by their first COUNTED bits, to tell rare ones from frequent ones.
COUNTED = 16

_TABLE = byte_table(WHITE_SPACE)
_PLACES = mix(np.arange(1, SHINGLE + 1, dtype=np.uint64)) | np.uint64(1)
_FLIPS = mix(np.arange(100, 100 + HASHES, dtype=np.uint64))
_FACTORS = mix(np.arange(1000, 1000 + HASHES, dtype=np.uint64)) | np.uint64(1)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of five words; of the whole sequence if it has fewer."""
    data = np.frombuffer((text or "").encode("utf-8", "replace").translate(LOWER), np.uint8)
    starts, ends = word_bounds(data, _TABLE)
    if not len(starts):
        return np.empty(0, np.uint64)
    words = word_hashes(data, starts, ends)
    k = min(SHINGLE, len(words))
    n = len(words) - k + 1
    hashes = np.full(n, k, np.uint64)
    for i in range(k):
        hashes += words[i : i + n] * _PLACES[i]
    return np.unique(mix(hashes))


def sketch(shingles: np.ndarray) -> bytes:
    """The minwise hashes of a set."""
    if not len(shingles):
        return b""
    return b"".join(((shingles ^ flip) * factor).min().tobytes() for flip, factor in zip(_FLIPS, _FACTORS))


def _short(sketch: bytes) -> bytes:
    """The lowest byte of each hash: enough to estimate how much two sets have in common. Equal hashes stay equal."""
    return sketch[::8]


def _set_id(shingles: np.ndarray) -> bytes:
    return blake2b(shingles.tobytes(), digest_size=16).digest()


def _describe(texts: list[str | None]) -> list:
    sets = [shingle_set(t) for t in texts]
    sketches = [sketch(s) for s in sets]
    return [[len(s) for s in sets], [_set_id(s) for s in sets], sketches, [_short(s) for s in sketches]]


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], list[bytes]]]:
    """Groups of rows with equal first column from batches sorted by it, as lists of the other two columns."""
    current, ids, values = None, [], []
    for batch in batches:
        for key, one, value in zip(*(c.to_pylist() for c in batch.columns)):
            if key != current:
                if len(ids) > 1:
                    yield ids, values
                current, ids, values = key, [], []
            ids.append(one)
            values.append(value)
    if len(ids) > 1:
        yield ids, values


def _roots(n: int, pairs: np.ndarray) -> list[int]:
    """The smallest member of each one's connected group, for links between 0..n-1."""
    parent = list(range(n))

    def find(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i, j in pairs.tolist():
        a, b = find(i), find(j)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return [find(i) for i in range(n)]


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many values every two of the sets share."""
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, value, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[value] > 1
    owners, column = owners[shared], (np.cumsum(times > 1) - 1)[value[shared]]
    order = np.argsort(column, kind="stable")
    owners, column = owners[order], column[order]
    counts = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):  # values held at once
        part = slice(*np.searchsorted(column, [start, start + 4096]))
        holds = np.zeros((len(sets), min(4096, int(column[-1]) + 1 - start)), np.float32)
        holds[owners[part], column[part] - start] = 1
        counts += holds @ holds.T
    return counts


def _per_group(rows: DataFrame, key: str, schema: str, function: Callable[[list, list], Iterator[tuple]]) -> DataFrame:
    """Apply ``function(ids, values)`` to the groups of ``rows (key, id, value)`` that have two rows or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for ids, values in _groups(batches):
            out += function(ids, values)
            if len(out) >= 10_000:
                yield _record(out, schema)
                out = []
        if out:
            yield _record(out, schema)

    return rows.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)


def _record(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"bigint": pa.int64(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(zip(*rows), fields)], names=[n for n, _ in fields])


def _alike(least: float) -> Callable[[list, list], Iterator[tuple]]:
    """Cuts a node into clusters whose short sketches agree in at least ``least`` of the hashes, somewhere along a chain."""

    def clusters(ids: list[bytes], sketches: list[bytes]) -> Iterator[tuple]:
        hashes = np.frombuffer(b"".join(sketches), np.uint8).reshape(len(ids), -1)
        agree = np.zeros((len(ids), len(ids)), np.uint8)
        for column in hashes.T:
            agree += column[:, None] == column
        pairs = np.argwhere(np.triu(agree >= least * hashes.shape[1], 1))
        members: dict[int, list[bytes]] = {}
        for one, root in zip(ids, _roots(len(ids), pairs)):
            members.setdefault(root, []).append(one)
        for found in members.values():
            if len(set(found)) > 1:
                cluster = int.from_bytes(blake2b(b"".join(sorted(set(found))), digest_size=8).digest(), "little", signed=True)
                yield from ((cluster, one) for one in set(found))

    return clusters


def _confirmed(percent: int) -> Callable[[list, list], Iterator[tuple]]:
    """Links between the members of a cluster, by their full sets: one for each member of a connected group but its first."""

    def links(ids: list[bytes], sets: list[bytes]) -> Iterator[tuple]:
        whole = dict(zip(ids, (np.frombuffer(s, np.uint64) for s in sets)))
        ids, sizes = list(whole), np.array([len(s) for s in whole.values()])
        common = common_counts(list(whole.values()))
        linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
        roots = _roots(len(ids), np.argwhere(np.triu(linked, 1)))
        return ((one, ids[root]) for one, root in zip(ids, roots) if one != ids[root])

    return links


def _minwise(number: Column) -> Column:
    return F.substr("sketch", number * 8 + 1, F.lit(8))


def _sized(nodes: DataFrame) -> DataFrame:
    """The nodes of two sets or more, with their sizes."""
    sizes = nodes.groupBy("node").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > 1)
    return materialize(nodes.join(sizes, "node"), "path_nodes")


def _first_nodes(sets: DataFrame) -> DataFrame:
    """The nodes in which the trees start."""
    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))
    return _sized(sets.select("set_id", "sketch", tree.alias("tree")).select(
        "set_id", "tree", F.xxhash64("tree", _minwise(2 * F.col("tree")), _minwise(2 * F.col("tree") + 1)).alias("node"), F.lit(None).cast("bigint").alias("parent")))


def _units(sets: DataFrame, first: DataFrame | None = None) -> DataFrame:
    """Branch the sets until nodes are small or hold sets that are much alike, and cut those into units: ``(unit, set_id)``.

    No unit holds many more than UNIT sets, and a set is in about as many units as there are trees. ``first`` are the trees' first nodes, if they are
    known already.
    """
    sized = _first_nodes(sets) if first is None else first
    done = None
    for level in range(LEVELS + 1):
        final = (F.col("size") <= UNIT) | F.coalesce(F.col("size") > ALIKE * F.col("parent"), F.lit(False)) | F.lit(level == LEVELS)
        done = sized.where(final) if done is None else done.unionByName(sized.where(final))
        large = sized.where(~final)
        if level == LEVELS or large.isEmpty():
            break
        if level == 0:
            branching = store_table(large.select("set_id").distinct(), "branching_sets")
            sets = materialize(sets.join(branching, "set_id", "left_semi"), "branching_sketches")
        # One further hash for every node and a second one for half of them: sets as similar as asked for are then expected to
        # meet again in more than one branch. No path takes a hash twice, and each tree takes them in an order of its own.
        branch = F.when(F.pmod("node", F.lit(2)) == 0, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
        # The turns of a tree differ, as 37 is a prime, and leave out the two hashes that it starts with.
        turn = (F.col("tree") + 1) * (2 * level + F.col("branch")) % 37
        branches = large.select("set_id", "tree", "node", "size", F.explode(branch).alias("branch")).withColumn("hash", (2 * F.col("tree") + 2 + turn) % HASHES)
        sized = _sized(branches.join(sets, "set_id").select(
            "set_id", "tree", F.xxhash64("node", "hash", _minwise(F.col("hash"))).alias("node"), F.col("size").alias("parent")))
    return done.select(F.xxhash64("node", _part("node", F.ceil(F.col("size") / UNIT))).alias("unit"), "set_id")


def _part(key: str, parts: Column) -> Column:
    """Deals the sets of a key into parts at random."""
    return F.pmod(F.xxhash64("set_id", key), parts)


def _times(sets: DataFrame) -> np.ndarray:
    """How often shingles with the same first bits occur in ``sets (shingles)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(1 << COUNTED, np.int64)
        for batch in batches:
            times += np.bincount(_first_bits(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint64)), minlength=len(times))
        seen = np.flatnonzero(times)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(times[seen])], names=["bits", "times"])

    found = sets.select("shingles").mapInArrow(run, "bits bigint, times bigint").groupBy("bits").agg(F.sum("times").alias("times")).toArrow()
    times = np.zeros(1 << COUNTED, np.int64)
    times[found["bits"].to_numpy()] = found["times"].to_numpy()
    return times


def _first_bits(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTED)).astype(np.int64)


def _rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """``(shingle, set_id, group)``: so many of the rarest shingles of ``sets (set_id, group, shingles)`` that any two linked sets have one in common.

    A set shares at least ``percent`` of its shingles with a linked one. With all shingles in one order, the first common one is then among those that
    are left when all but one of that many are taken from the end. This holds for any order; rare ones first makes the fewest sets meet.
    """
    times = _times(sets)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                rarest = []
                for value in part.column(2).to_pylist():
                    shingles = np.frombuffer(value, np.uint64)
                    shared = -(-percent * len(shingles) // 100)
                    rarest.append(shingles[np.argsort(times[_first_bits(shingles)], kind="stable")[: len(shingles) - shared + 1]])
                rows = pa.array(np.repeat(np.arange(len(rarest)), [len(r) for r in rarest]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(rarest).view(np.int64)), part.column(0).take(rows), part.column(1).take(rows)], names=["shingle", "set_id", "group"])

    return sets.select("set_id", "group", "shingles").mapInArrow(run, "shingle bigint, set_id binary, group bigint")


def _units_between_groups(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Units in which every two linked ones of ``sets (set_id, shingles)`` meet that are not in one group yet: ``(unit, set_id)``.

    Sets that share one of their rarest shingles meet. The members of a large group would do so again for each of these shingles; they meet the
    others that share any of them just once.
    """
    sets = store_table(sets.join(groups, F.col("set_id") == F.col("id"), "left").select(
        "set_id", F.xxhash64(F.coalesce("root", "set_id")).alias("group"), "shingles"), "grouped_sets")
    large = store_table(sets.groupBy("group").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > UNIT // 2).select(
        "group", F.ceil(F.col("size") / UNIT).alias("parts")), "large_groups")
    rarest = store_table(_rarest_shingles(sets, percent), "rarest_shingles")
    several = F.min("group") != F.max("group")
    common = store_table(rarest.groupBy("shingle").agg(several.alias("several")).where("several").select("shingle"), "common_shingles")
    rarest = store_table(rarest.join(common, "shingle").join(large, "group", "left"), "shared_shingles")

    # Sets of small groups. Shingles that the same sets share make one node; the parts of a large node meet two by two.
    small = rarest.where("parts IS NULL").select("shingle", "set_id", "group")
    nodes = store_table(small.groupBy("shingle").agg(F.bit_xor(F.xxhash64("set_id")).alias("node"), several.alias("several")).where("several"), "shingle_nodes")
    members = store_table(small.join(nodes, "shingle").select("node", "set_id").distinct(), "node_members")
    sizes = store_table(members.groupBy("node").agg(F.ceil(F.count(F.lit(1)) / UNIT).alias("parts")), "node_parts")
    placed = members.join(sizes, "node").select("node", "set_id", _part("node", F.col("parts")).alias("part"), _each("parts").alias("other"))
    between_small = placed.select(F.xxhash64("node", F.least("part", "other"), F.greatest("part", "other")).alias("unit"), "set_id")

    # Large groups and the sets of others that share a shingle with them: each part of the group meets each part of the others.
    hosts = store_table(rarest.where("parts IS NOT NULL").select("shingle", F.col("group").alias("host"), F.col("parts").alias("host_parts")).distinct(), "hosts")
    guests = store_table(rarest.join(hosts, "shingle").where("host < group OR (parts IS NULL AND host != group)").select(
        "host", "host_parts", "set_id").distinct(), "guests")
    rooms = store_table(guests.groupBy("host").agg(F.ceil(F.count(F.lit(1)) / UNIT).alias("rooms")), "guest_parts")
    visits = guests.join(rooms, "host").select("host", "set_id", _each("host_parts").alias("part"), _part("host", F.col("rooms")).alias("room"))
    own = sets.join(large, "group").join(rooms, F.col("group") == F.col("host")).select(
        "host", "set_id", _part("host", F.col("parts")).alias("part"), _each("rooms").alias("room"))
    return between_small.unionByName(visits.unionByName(own).select(F.xxhash64("host", "part", "room").alias("unit"), "set_id"))


def _each(parts: str) -> Column:
    """One row for each part."""
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(parts) - 1))


def connected_groups(links: DataFrame) -> DataFrame:
    """``(id, root)`` for every end of ``links (a, b)``: the smallest id of its connected group.

    Each round links all neighbours of an id to the smallest one, first the larger neighbours, then the smaller ones, until only stars
    are left. The smallest neighbours are stored before they are joined: Spark then copies them to all tasks if they are few, and else can
    split the links of an id that has very many, which it does not do beside an aggregation.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = store_table(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root")), "least_neighbours")
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(
            least.where("a != root").select("a", F.col("root").alias("b"))).where("a != b").distinct()
        least = store_table(edges.groupBy("a").agg(F.min("b").alias("root")), "least_neighbours")
        edges = edges.join(least, "a").where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(
            least.select("a", F.col("root").alias("b"))).distinct()
        edges = materialize(edges, "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select("b").distinct().select(F.col("b").alias("id"), F.col("b").alias("root"))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("root")).unionByName(roots)


def near_duplicates(docs: DataFrame, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id, kept)``, one row for each row of ``docs``.

    Documents are linked if they share at least ``percent`` of the shingles that either has. ``component_id`` is the smallest id that a chain
    of links reaches, and ``kept`` marks the document with that id. Words are separated by white space, with A-Z as a-z. Null
    and empty texts have no shingles and are linked with nothing.
    """
    described = materialize(map_texts(docs, id_col, text_col, "n_shingles int, set_id binary, sketch binary, short binary", lambda: _describe), "shingle_sketches")
    described = described.withColumnRenamed(id_col, "id")
    sets = described.where("n_shingles > 0").groupBy("set_id").agg(F.min("id").alias("first_id"), F.first("sketch").alias("sketch"), F.first("short").alias("short"))
    sets = materialize(sets, "shingle_sets")

    first = _first_nodes(sets.select("set_id", "sketch"))
    crowded = store_table(first.where(F.col("size") > UNIT).select("set_id").distinct(), "crowded_sets")
    units = _units(sets.select("set_id", "sketch"), first)
    clusters = _per_group(units.join(sets, "set_id").select("unit", "set_id", "short"), "unit", "cluster bigint, set_id binary", _alike(percent / 100 - 0.3))
    clusters = store_table(clusters.distinct(), "clusters")
    compared = clusters.select("set_id").unionByName(crowded).distinct()
    needed = store_table(compared.join(sets, "set_id").select(F.col("first_id").alias("needed_id")).distinct(), "compared_documents")

    # Most texts are compared with none. The filter keeps them where they lie, so that only the others are moved by the join.
    possible = key_filter(needed.select(F.xxhash64("needed_id").alias("key")), "key")
    again = docs.select(id_col, text_col).where(possible(F.xxhash64(docs[id_col]))).join(needed.hint("merge"), docs[id_col].eqNullSafe(needed["needed_id"]), "left_semi")

    def load():
        def full(texts):
            found = [shingle_set(t) for t in texts]
            return [[_set_id(s) for s in found], [s.tobytes() for s in found]]
        return full

    full = store_table(map_texts(again, id_col, text_col, "set_id binary, shingles binary", load).select("set_id", "shingles"), "full_sets")

    def links(members: DataFrame, key: str) -> DataFrame:
        return _per_group(members.join(full, "set_id").select(key, "set_id", "shingles"), key, "a binary, b binary", _confirmed(percent))

    groups = connected_groups(links(clusters, "cluster"))
    if not crowded.isEmpty():
        found = links(store_table(_units_between_groups(crowded.join(full, "set_id"), groups, percent), "units_between_groups"), "unit")
        groups = connected_groups(groups.select(F.col("id").alias("a"), F.col("root").alias("b")).unionByName(found))

    labelled = sets.join(groups, sets["set_id"] == groups["id"]).select("set_id", "first_id", "root")
    least = store_table(labelled.groupBy("root").agg(F.min("first_id").alias("component")), "group_ids")
    grouped = labelled.join(least, "root").select("set_id", "component")
    # Copies of one text share a set; sets without links to others are their own group.
    own = sets.join(grouped, "set_id", "left").select("set_id", F.coalesce("component", "first_id").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id"))
    return described.select("id", "n_shingles", "set_id").join(own, "set_id", "left").select(
        F.col("id").alias(id_col), F.col("n_shingles").cast("bigint").alias("n_shingles"), component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def keep_one_of_each_group(docs: DataFrame, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with the smallest id of their group of near-duplicates; rows that repeat its id stay too.

    Null and empty texts are nobody's duplicates and stay.
    """
    found = near_duplicates(docs, percent, id_col, text_col).where("kept").select(F.col(id_col).alias("_kept")).distinct()
    return docs.join(found, docs[id_col].eqNullSafe(found["_kept"]), "left_semi")
