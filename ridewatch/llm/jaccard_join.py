"""Similarity join of texts on the Jaccard index of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .components import connected_components
from .scratch import steps, written
from .text import Words, blocks, mix, shingles, text_column

BITS = 2048
LEAF = 8


def shingle_sets(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text of a batch."""
    for block in blocks(text_column(batch)):
        runs, at = shingles(Words(block, lower=True), width)
        for i in range(len(block)):
            yield np.unique(runs[at[i]:at[i + 1]])


def set_code(own: np.ndarray) -> int:
    """A 64-bit code that equal sets share."""
    return int(mix(np.array([mix(own.copy()).sum() + np.uint64(len(own))], np.uint64)).view(np.int64)[0])


def packed_set(own: np.ndarray) -> bytes:
    """The upper 48 bits of each element, enough to tell the elements of two sets apart."""
    return own.view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def unpacked_set(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // 6, 8), np.uint8)
    out[:, 2:] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return mix(out.view(np.uint64).ravel())


def signature(own: np.ndarray, size: int = BITS) -> np.ndarray:
    """The bitmap of a set: one bit for all elements that agree in their low bits."""
    bits = np.zeros(size, bool)
    bits[(own & np.uint64(size - 1)).astype(np.int64)] = True
    return np.packbits(bits)


def own_signature(own: np.ndarray) -> bytes:
    """A bitmap of two to four bits for each element."""
    return signature(own, max(64, 2 << len(own).bit_length())).tobytes()


def may_link(bitmaps: list[np.ndarray], sizes: list[int], components: list[int], percent: int) -> np.ndarray:
    """Which of some sets could link with one of another component, as far as bitmaps and sizes tell."""
    order = np.argsort(np.array(sizes), kind="stable")
    ordered, size, component = [bitmaps[i] for i in order], np.array(sizes)[order], np.array(components)[order]
    found, length = np.zeros(len(order), bool), 0
    for i, end in enumerate(np.searchsorted(size, size * 100 // percent, "right")):
        if len(ordered[i]) != length:  # the parts of a larger set's bitmap add up to a bitmap of this length
            length, first = len(ordered[i]), i
            bits = np.stack([np.bitwise_or.reduce(b.reshape(-1, length)) for b in ordered[i:]])
            collided = size[i:] - np.bitwise_count(bits).sum(1, dtype=np.int64)
        others = np.arange(i + 1, end)
        others = others[(component[others] != component[i]) & ~(found[others] & found[i])]
        most = (np.bitwise_count(bits[others - first] & bits[i - first]).sum(1, dtype=np.int64)
                + np.minimum(collided[others - first], collided[i - first]))
        fit = others[(100 + percent) * most >= percent * (size[others] + size[i])]
        if len(fit):
            found[fit] = found[i] = True
    return found[np.argsort(order)]


class SignatureTree:
    """Sets under nodes that hold the union of their bitmaps and the range of their sizes.

    Two sets share at most as many elements as their bitmaps share bits, plus
    what collided in one of them; for nodes the largest such number holds.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        order = sorted(range(len(sets)), key=lambda i: int(sets[i][0]))  # similar sets tend to share their first element
        packed = np.stack([signature(sets[i]) for i in order]).view(np.uint64)
        sizes = np.array([len(sets[i]) for i in order])
        collided = sizes - np.bitwise_count(packed).sum(1)
        level = [(packed[k:k + LEAF], sizes[k:k + LEAF], collided[k:k + LEAF], order[k:k + LEAF])
                 for k in range(0, len(order), LEAF)]
        nodes = [self._node(*part) for part in level]
        while len(nodes) > 1:
            nodes = [self._over(nodes[k:k + 4]) if len(nodes[k:k + 4]) > 1 else nodes[k] for k in range(0, len(nodes), 4)]
        self.root = nodes[0]

    @staticmethod
    def _node(bits, sizes, collided, below):
        return np.bitwise_or.reduce(bits), int(sizes.min()), int(sizes.max()), int(collided.max()), below

    def _over(self, nodes):
        return (np.bitwise_or.reduce([n[0] for n in nodes]), min(n[1] for n in nodes), max(n[2] for n in nodes),
                max(n[3] for n in nodes), nodes)

    def links(self, percent: int, wanted) -> list[tuple[int, int]]:
        """Linked pairs that join all sets which links connect; ``wanted(i, j)`` may rule pairs out."""
        root_of, found, stack = list(range(len(self.sets))), [], [(self.root, self.root)]

        def root(i: int) -> int:
            while root_of[i] != i:
                root_of[i] = i = root_of[root_of[i]]
            return i

        while stack:
            x, y = stack.pop()
            least = -(-percent * (x[1] + y[1]) // (100 + percent))  # elements that linked sets share at least
            if 100 * x[2] < percent * y[1] or 100 * y[2] < percent * x[1]:
                continue
            if x is not y and min(x[2], y[2], int(np.bitwise_count(x[0] & y[0]).sum()) + min(x[3], y[3])) < least:
                continue
            inner = [isinstance(n[4][0], tuple) for n in (x, y)]
            if inner[0] or inner[1]:
                ours, theirs = x[4] if inner[0] else [x], y[4] if inner[1] else [y]
                stack += [(a, b) for k, a in enumerate(ours) for b in (theirs[k:] if x is y else theirs)]
                continue
            for k, i in enumerate(x[4]):
                for j in y[4][k + 1:] if x is y else y[4]:
                    a, b = self.sets[i], self.sets[j]
                    if (100 * min(len(a), len(b)) < percent * max(len(a), len(b)) or root(i) == root(j) or not wanted(i, j)):
                        continue
                    shared = len(a) + len(b) - len(np.unique(np.concatenate((a, b))))
                    if 100 * shared >= percent * (len(a) + len(b) - shared):
                        root_of[root(i)] = root(j)
                        found.append((i, j))
        return found


def likely_in(rows: DataFrame, ids: DataFrame, name: str, bits: int = 1 << 25) -> DataFrame:
    """The ``rows`` whose doc_id is in column ``name`` of ``ids``, and few others: a small bitmap of hashed ids tells.

    It goes to every task, so that rows can be left out before they are shuffled.
    """
    def hashed(column: str) -> Column:
        return F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(bits)) + 1

    bitmap = (ids.select(hashed(name).alias("h")).groupBy(F.bitmap_bucket_number("h").alias("_bucket"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("h")).alias("_bitmap")))
    at = F.bitmap_bit_position(hashed("doc_id")).cast("int")
    byte = F.conv(F.hex(F.substring("_bitmap", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.join(F.broadcast(bitmap), F.bitmap_bucket_number(hashed("doc_id")) == F.col("_bucket"))
            .where(byte.bitwiseAND(F.pow(F.lit(2), at % 8).cast("int")) != 0).select(*rows.columns))


def link_similar(documents: DataFrame, width: int = 4, percent: int = 85, frequent_share: float = 0.001,
                 block_rows: int = 256) -> DataFrame:
    """Group texts whose sets of ``width``-word shingles have a Jaccard index of ``percent`` or more.

    Returns one row per document: doc_id, n_shingles and component_id, the
    smallest doc_id that a chain of links reaches.

    1. Equal sets become one class, named by its smallest doc_id.
    2. Linked sets of n shingles must share one of the first n - percent * n + 1 in
       any fixed order; shingles of over ``frequent_share`` of the texts come last.
       Classes meet under each such shingle if their sizes allow a link.
    3. Signatures rule out most chance meetings. Then each class sends its set to the largest
       meeting it takes part in, where a signature tree finds the links. A meeting over
       ``block_rows`` is cut into blocks that all hold its first class as well.
    4. Links are joined to components. Only meetings whose classes still lie in several of them
       compare again, and only across these: the classes outside the largest component, in blocks,
       with each other and with all others. So a large group of near copies is sent once, not in all pairs of blocks.
       In both rounds signatures are compared first: a set is sent only where it could link two components.

    Texts without words have no shingles and link with nothing, as have rows
    without doc_id. Letters A-Z count as lower case.
    """
    with steps(documents.sparkSession):
        return _link_similar(documents.select("doc_id", "text"), width, percent, frequent_share, block_rows)


def _link_similar(texts: DataFrame, width: int, percent: int, frequent_share: float, block_rows: int) -> DataFrame:

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch, width))
            codes = [set_code(s) if len(s) else None for s in sets]
            tokens, times = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_counts=True)
            often = times >= max(5, frequent_share * len(sets))
            n, m = len(sets), int(often.sum())
            yield pa.record_batch([
                pa.concat_arrays([batch.column("doc_id").cast(pa.int64()), pa.nulls(m, pa.int64())]),
                pa.array([len(s) for s in sets] + [None] * m, pa.int64()), pa.array(codes + [None] * m, pa.int64()),
                pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(tokens[often].view(np.int64))]),
                pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(times[often])]),
                pa.array([own_signature(s) for s in sets] + [None] * m, pa.binary())],
                ["doc_id", "n", "code", "token", "times", "bits"])

    described = written(texts.mapInArrow(
        describe, "doc_id long, n long, code long, token long, times long, bits binary"), "shingles")
    rows = described.where("n is not null").select("doc_id", "n", "code")
    total = rows.count()
    # At most (shingles per text) / frequent_share shingles can be this frequent, whatever the number of texts.
    frequent = np.array([r.token for r in described.where("token is not null").groupBy("token").agg(F.sum("times").alias("times"))
                         .where(F.col("times") >= frequent_share * total).select("token").collect()], np.int64).view(np.uint64)
    frequent = np.sort(np.append(frequent, np.uint64(2 ** 64 - 1)))

    def leading(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            out = []
            for own in shingle_sets(batch, width):
                code = set_code(own) if len(own) else None
                if code is None or code in seen:
                    continue
                seen.add(code)
                first = len(own) - (percent * len(own) + 99) // 100 + 1
                late = frequent[np.searchsorted(frequent, own)] == own
                out.append((np.concatenate((own[~late], own[late]))[:first], len(own), code))
            times = [len(tokens) for tokens, _, _ in out]
            yield pa.record_batch([
                pa.array(np.concatenate([*(t for t, _, _ in out), np.zeros(0, np.uint64)]).view(np.int64)),
                pa.array(np.repeat(np.array([n for _, n, _ in out], np.int64), times)),
                pa.array(np.repeat(np.array([c for _, _, c in out], np.int64), times))], ["token", "n", "code"])

    by_size = Window.partitionBy("token").orderBy("n", "code")
    near = (F.lag("n").over(by_size) * 100 >= F.col("n") * percent) | (F.col("n") * 100 >= F.lead("n").over(by_size) * percent)
    met = (texts.mapInArrow(leading, "token long, n long, code long")
           .select("code", near.alias("near"), F.first("code").over(by_size).alias("meeting"))
           .where("near").groupBy("meeting", "code").agg(F.lit(1).alias("one")).select("meeting", "code"))
    met = written(met, "meetings")
    parts = met.groupBy("meeting").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("parts"))
    classes = rows.where("code is not null").groupBy("code").agg(F.min("doc_id").alias("first_id"))
    signed = described.where("code is not null").groupBy("code").agg(F.max("n").alias("n"), F.max("bits").alias("bits"))

    places = ["meeting", "task", "component", "code"]

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of each run of one meeting and task that could link with one of another component."""
        def kept(group: list) -> list:
            fit = may_link([np.frombuffer(bits, np.uint64) for *_, bits in group], [n for *_, n, _ in group], [c for c, *_ in group], percent)
            return [(*last, component, code) for (component, code, _, _), f in zip(group, fit, strict=True) if f]

        last, group = None, []
        for batch in batches:
            out = []
            for meeting, task, *row in zip(*(batch.column(c).to_pylist() for c in [*places, "n", "bits"]), strict=True):
                if (meeting, task) != last:
                    out += kept(group) if group else []
                    last, group = (meeting, task), []
                group.append(row)
            yield pa.record_batch([pa.array([x[k] for x in out], pa.int64()) for k in range(4)], places)
        out = kept(group) if group else []
        yield pa.record_batch([pa.array([x[k] for x in out], pa.int64()) for k in range(4)], places)

    def promising(tasks: DataFrame) -> DataFrame:
        """The rows of ``tasks`` (meeting, task, component, code) that signatures do not rule out."""
        return (tasks.join(signed, "code").select(*places, "n", "bits").repartition("meeting", "task").sortWithinPartitions("meeting", "task")
                .mapInArrow(likely, ", ".join(f"{c} long" for c in places)))

    sized = met.join(parts, "meeting")
    small = promising(sized.where("parts = 1").select("meeting", F.lit(0).alias("task"), F.col("code").alias("component"), "code"))
    met = written(sized.where("parts > 1").select("meeting", "code").unionByName(small.select("meeting", "code")), "likely")
    names = ["meeting", "task", "component", "doc_id", "own"]

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each set once per task where it is wanted."""
        for batch in batches:
            out = []
            for own, code, doc_id, component, tasks in zip(shingle_sets(batch, width), *(
                    batch.column(c).to_pylist() for c in ("code", "first_id", "component", "tasks")), strict=True):
                if not len(own) or set_code(own) != code:  # another text under the same id
                    continue
                packed = packed_set(own)
                for t in tasks:
                    out.append((t["meeting"], t["task"], component, doc_id, packed))
                    if len(out) >= 2000 or len(packed) * len(out) > 1 << 23:
                        yield pa.record_batch([pa.array(c) for c in zip(*out, strict=True)], names)
                        out = []
            if out:
                yield pa.record_batch([pa.array(c) for c in zip(*out, strict=True)], names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links between components within each run of rows of one meeting and task."""
        def links(group: list) -> list[tuple[int, int]]:
            if len({component for component, _, _ in group}) < 2:
                return []
            tree = SignatureTree([unpacked_set(own) for _, _, own in group])
            return [(group[i][1], group[j][1]) for i, j in tree.links(percent, lambda i, j: group[i][0] != group[j][0])]

        last, group = None, []
        for batch in batches:
            found = []
            for meeting, task, *row in zip(*(batch.column(c).to_pylist() for c in names), strict=True):
                if (meeting, task) != last:
                    found += links(group)
                    last, group = (meeting, task), []
                group.append(row)
            yield pa.record_batch([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])
        found = links(group)
        yield pa.record_batch([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    def compared(tasks: DataFrame, known: DataFrame, name: str) -> DataFrame:
        """Links found by ``tasks`` (code, meeting, task) between classes of different components in ``known``."""
        members = (promising(tasks.join(known.where("first_id is not null").select("code", "component"), "code"))
                   .join(known.select("code", "first_id"), "code").groupBy("first_id", "code", "component")
                   .agg(F.collect_set(F.struct("meeting", "task")).alias("tasks")))
        members = written(members, "members")
        sets = (likely_in(texts, members, "first_id").join(members, F.col("doc_id") == F.col("first_id")).select("text", "code", "first_id", "component", "tasks")
                .mapInArrow(with_sets, "meeting long, task long, component long, doc_id long, own binary"))
        return written(sets.repartition("meeting", "task").sortWithinPartitions("meeting", "task").mapInArrow(compare, "a long, b long"), name)

    def blocks_of(count: str) -> Column:
        return F.ceil(F.col(count) / block_rows).cast("long")

    def numbers(count: Column) -> Column:
        return F.when(count > 0, F.sequence(F.lit(0).cast("long"), count - 1)).otherwise(F.array().cast("array<long>"))

    # First round: each class in its largest meeting, whose first class joins every block.
    largest = (met.join(met.groupBy("meeting").agg(F.count("*").alias("size")), "meeting").groupBy("code")
               .agg(F.max(F.struct("size", "meeting")).alias("m")).select("code", "m.meeting", blocks_of("m.size").alias("blocks")))
    tasks = largest.select("code", "meeting", F.pmod("code", "blocks").alias("task"))
    hosts = largest.select(F.col("meeting").alias("code"), "meeting", F.pmod("code", "blocks").alias("task"))
    edges = compared(tasks.unionByName(hosts).distinct(), classes.withColumn("component", F.col("first_id")), "links")

    # Second round: what still lies apart. The largest component of a meeting needs no comparison with itself.
    components = connected_components(edges).withColumnsRenamed({"node": "first_id"})
    named = classes.join(components, "first_id", "left").withColumn("component", F.coalesce("component", "first_id"))
    apart = met.join(named, "code").groupBy("meeting", "component").agg(F.count("*").alias("n")).groupBy("meeting").agg(
        F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("all"), F.count("*").alias("components")).where("components > 1")
    apart = apart.select("meeting", F.col("main.component").alias("main"), blocks_of("main.n").alias("mains"),
                         F.ceil((F.col("all") - F.col("main.n")) / block_rows).cast("long").alias("others"), (F.col("all") <= block_rows).alias("single"))
    mine, others, mains = F.pmod("code", "others"), F.col("others"), F.col("mains")
    with_main = F.when(F.col("component") == F.col("main"), F.transform(numbers(others), lambda i: i * F.col("mains") + F.pmod("code", "mains")))
    with_others = F.concat(F.transform(numbers(mains), lambda j: mine * mains + j),
                           F.transform(numbers(others), lambda k: others * mains + F.least(mine, k) * others + F.greatest(mine, k)))
    wanted = F.when(F.col("single"), F.array(F.lit(0).cast("long"))).otherwise(F.coalesce(with_main, with_others))
    again = met.join(apart, "meeting").join(named.select("code", "component"), "code").select("code", "meeting", F.explode(wanted).alias("task"))
    edges = edges.unionByName(compared(again, named, "more_links"))
    components = connected_components(edges).withColumnsRenamed({"node": "first_id", "component": "component_id"})
    named = classes.join(components, "first_id", "left").select("code", F.coalesce("component_id", "first_id").alias("component_id"))
    return rows.join(named, "code", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
