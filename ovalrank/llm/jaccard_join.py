"""Similarity join of texts on their word n-grams, with a prefix tree per group of candidates.

Every text becomes a set of n-grams in one global order, rare ones first. Two sets that
are similar enough share an n-gram among the first few of either one. So most texts drop
out at once, as too few of their n-grams occur anywhere else; for the others these
prefixes give the candidates. Candidates that hang together are compared in one task: their sets go into
a prefix tree that is ordered from frequent to rare, so that similar sets share a path and
the overlap with it is counted once. A subtree is left out as soon as the lengths that
remain can't reach the similarity.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovalrank.llm import spans
from ovalrank.llm.components import connected_components
from ovalrank.llm.tables import read_table, small_side, stored

#: N-grams compared in one task. Larger groups of candidates are split into blocks.
GROUP_GRAMS = 1_000_000

#: N-grams whose repeats are counted in one task.
PART_GRAMS = 3_000_000

#: Sets that walk through a prefix tree together.
WALKS = 32


class PrefixTree:
    """Distinct sets of small integers, each an ascending array, as paths from a common root.

    An edge holds the tokens between two branches. Edges are kept by level, so a walk
    handles all open branches of a level at once.
    """

    def __init__(self, sets: list[np.ndarray]):
        order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
        depth, row, path, parent = [0], [-1], [order[0]], [-1]  # by node; path: a set that runs through it
        stack, before = [0], np.zeros(0, dtype=np.int64)

        def node(to: int, end: int, through: int) -> int:
            depth.append(to), row.append(end), path.append(through), parent.append(-1)
            return len(depth) - 1

        for i in order:
            own = sets[i]
            m = min(len(own), len(before))
            differ = np.flatnonzero(own[:m] != before[:m])
            shared = int(differ[0]) if len(differ) else m
            while depth[stack[-1]] > shared:
                last = stack.pop()
                if depth[stack[-1]] < shared:
                    stack.append(node(shared, -1, path[last]))
                parent[last] = stack[-1]
            stack.append(node(len(own), i, i))
            before = own
        while len(stack) > 1:
            last = stack.pop()
            parent[last] = stack[-1]

        level = [-1] * len(depth)
        level[0] = 0
        for i in range(1, len(depth)):
            chain = [i]
            while level[chain[-1]] < 0:
                chain.append(parent[chain[-1]])
            for below, above in zip(chain[-2::-1], chain[:0:-1]):
                level[below] = level[above] + 1
        by_level = np.argsort(level, kind="stable")
        place = np.empty(len(depth), dtype=np.int64)
        place[by_level] = np.arange(len(depth))
        self.depth, self.row = np.array(depth)[by_level], np.array(row)[by_level]
        self.parent = place[np.array(parent)[by_level]]
        self.levels = np.concatenate([[0], np.cumsum(np.bincount(level))])
        above = np.where(np.arange(len(depth)) > 0, self.depth[self.parent], 0)
        edges = [sets[path[i]][a:b] for i, a, b in zip(by_level, above, self.depth)]
        self.tokens = np.concatenate(edges)
        self.ends = np.cumsum([len(x) for x in edges])
        self.starts = self.ends - np.array([len(x) for x in edges])
        self.last = np.array([x[-1] if len(x) else -1 for x in edges])
        self.low, self.high = np.where(self.row >= 0, self.depth, 1 << 62), self.depth.copy()
        for a, b in zip(self.levels[-2:0:-1], self.levels[:1:-1]):  # from the lowest level up
            np.minimum.at(self.low, self.parent[a:b], self.low[a:b])
            np.maximum.at(self.high, self.parent[a:b], self.high[a:b])

    def similar(self, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
        """(position in ``sets``, row of a stored set) of all similar pairs; walks with all sets at once."""
        size = np.array([len(own) for own in sets])
        marked = np.zeros((self.tokens.max() + 1, len(sets)), dtype=np.uint8)
        for i, own in enumerate(sets):
            marked[own, i] = 1
        found = []
        upper, got = np.zeros(1, dtype=np.int64), np.zeros((1, len(sets)), dtype=np.int32)  # open nodes of the level above
        for a, b in zip(self.levels[1:-1], self.levels[2:]):
            place = np.full(len(self.depth), -1)
            place[upper] = np.arange(len(upper))
            at = a + np.flatnonzero(place[self.parent[a:b]] >= 0)
            if not len(at):
                break
            lengths = self.ends[at] - self.starts[at]
            firsts = np.cumsum(lengths) - lengths
            tokens = self.tokens[np.repeat(self.starts[at] - firsts, lengths) + np.arange(lengths.sum())]
            got = got[place[self.parent[at]]] + np.add.reduceat(marked[tokens], firsts, axis=0, dtype=np.int32)
            depth = self.depth[at][:, None]
            ends, who = np.nonzero((self.row[at][:, None] >= 0) & ((100 + percent) * got >= percent * (size + depth)))
            found.append((who, self.row[at][ends]))
            # The best set below has as many tokens left as this one, or as near to it as there are.
            rest = size - np.stack([np.searchsorted(own, self.last[at], side="right") for own in sets], axis=1)
            other = np.clip(depth + rest, self.low[at][:, None], self.high[at][:, None])
            reach = (100 + percent) * (got + np.minimum(rest, other - depth)) >= percent * (size + other)
            keep = reach.any(axis=1)
            upper, got = at[keep], got[keep]
        return np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found])


def cluster_sets(values: np.ndarray, offsets: np.ndarray, percent: int) -> np.ndarray:
    """For each set ``values[offsets[i]:offsets[i + 1]]`` the first set of its cluster."""
    _, tokens = np.unique(values, return_inverse=True)
    frequent = np.argsort(-np.bincount(tokens), kind="stable")
    rank = np.empty(len(frequent), dtype=np.int64)
    rank[frequent] = np.arange(len(frequent))
    tokens = rank[tokens]
    sets = [np.sort(tokens[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
    tree, cluster = PrefixTree(sets), np.arange(len(sets))
    for start in range(0, len(sets), WALKS):
        for i, rows in zip(*_by_first(*tree.similar(sets[start:start + WALKS], percent))):
            linked = np.unique(cluster[np.append(rows, start + i)])
            if len(linked) > 1:
                cluster[np.isin(cluster, linked)] = linked[0]
        if not cluster.any():
            break
    return cluster


def _by_first(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    order = np.argsort(keys, kind="stable")
    distinct, at = np.unique(keys[order], return_index=True)
    return distinct, np.split(values[order], at[1:])


def _text_sets(texts: pa.Array, width: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct n-grams of each text as ascending numbers, and a key per set."""
    words = spans.Words(texts)
    runs, first = spans.grams(words.hashes(spans.LOWER_CODES), words.first, width)
    runs = (runs >> np.uint64(1)).astype(np.int64)
    sets = [np.unique(runs[a:b]) for a, b in zip(first[:-1], first[1:])]
    return sets, np.array([int(spans.mix(x.astype(np.uint64)).sum() >> np.uint64(1)) for x in sets], dtype=np.int64)


def _set_keys(width: int):
    def run(batches):
        for batch in spans.slabs(batches, 1):
            sets, keys = _text_sets(batch.column(1), width)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys), pa.array([len(x) for x in sets], pa.int64())], ["id", "set_key", "n"])
    return run


def _sets(width: int):
    def run(batches):
        for batch in spans.slabs(batches, 1):
            sets, keys = _text_sets(batch.column(1), width)
            at = np.concatenate([[0], np.cumsum([len(x) for x in sets])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys), pa.ListArray.from_arrays(at, np.concatenate(sets))], ["id", "set_key", "tokens"])
    return run


def _deal_out(width: int, parts: int):
    """The n-grams of each slab of texts by part, packed: the rest of the n-gram's number, and whose it is.

    An n-gram of several sets of the slab is counted for them at once and sent on as one,
    so that even the most frequent n-gram is one entry per slab. A row with these counts has
    no owners; it goes to any part.
    """
    def run(batches):
        for slab in spans.slabs(batches, 1):
            for start in range(0, len(slab), 60_000):
                sets, keys = _text_sets(slab.column(1).slice(start, 60_000), width)
                keys, kept = np.unique(keys, return_index=True)
                sizes = np.array([len(sets[i]) for i in kept])
                tokens, owner = np.concatenate([sets[i] for i in kept]), np.repeat(np.arange(len(kept)), sizes)
                if not len(tokens):
                    continue
                order = np.argsort(tokens)
                tokens, owner = tokens[order], owner[order]
                first = np.flatnonzero(np.diff(tokens, prepend=-1))
                several = np.diff(np.append(first, len(tokens))) > 1
                counts = np.bincount(owner[np.repeat(several, np.diff(np.append(first, len(tokens))))], minlength=len(keys))
                owner = np.where(several, len(keys), owner[first])
                part, rest = tokens[first] % parts, (tokens[first] // parts).astype(np.uint32)
                order = np.argsort(part, kind="stable")
                cuts = np.searchsorted(part[order], np.arange(parts + 1))
                rows = [(int(keys[0] % parts), keys, counts.astype("<u4").tobytes(), b"")]
                for p in np.flatnonzero(np.diff(cuts)):
                    at = order[cuts[p]:cuts[p + 1]]
                    whose, owners = np.unique(owner[at], return_inverse=True)
                    rows.append((int(p), np.append(keys, -1)[whose], rest[at].tobytes(), owners.astype("<u2").tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.list_(pa.int64())),
                     pa.array([r[2] for r in rows], pa.binary()), pa.array([r[3] for r in rows], pa.binary())], ["part", "keys", "grams", "owners"])
    return run


def _count_repeated(table: pa.Table) -> pa.Table:
    """How many n-grams of each set also occur in another set, among those of one part.

    An n-gram and its owner share one number, so the part is sorted in place and held once.
    """
    lists = table["keys"].combine_chunks()
    distinct, owners = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    at = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
    entries, n, counted = np.empty(sum(len(x.as_buffer()) for x in table["owners"]) // 2, dtype=np.uint64), 0, []
    for a, b, grams, whose in zip(at[:-1], at[1:], table["grams"], table["owners"]):
        grams, whose = np.frombuffer(grams.as_buffer(), dtype=np.uint32), np.frombuffer(whose.as_buffer(), dtype="<u2")
        if len(whose):
            part = entries[n:n + len(grams)]
            part[:] = grams
            part <<= np.uint64(32)
            part |= owners[a:b][whose].astype(np.uint64)
            n += len(grams)
        else:
            counted.append(pa.table({"set_key": distinct[owners[a:b]], "repeated": grams.astype(np.int64)}))
    entries.sort()
    gram = entries.view("<u4")[1::2]
    alike = gram[1:] == gram[:-1]
    entries = entries[(np.append(alike, False) | np.append(False, alike))[:n]]  # most n-grams occur once
    owner, gram = entries.view("<u4")[::2], entries.view("<u4")[1::2]
    first = np.flatnonzero(np.append(True, gram[1:] != gram[:-1])[:len(gram)])
    sizes = np.diff(np.append(first, len(gram)))
    # Owners ascend within an n-gram. A negative key, the least, stands for several sets.
    repeated = (distinct[owner[first]] < 0) | (owner[first] != owner[first + sizes - 1])
    counts = np.bincount(owner[np.repeat(repeated, sizes)], minlength=len(distinct))
    found = np.flatnonzero(counts)
    return pa.concat_tables([*counted, pa.table({"set_key": distinct[found], "repeated": counts[found]})])


def _candidates(texts: DataFrame, firsts: DataFrame, width: int, percent: int) -> DataFrame:
    """Sets (set_key, id, n) with enough n-grams that occur in other sets, too. No other set can be similar to one."""
    total = firsts.agg(F.sum("n")).first()[0] or 0
    parts = int(total // PART_GRAMS + 16)
    dealt = texts.mapInArrow(_deal_out(width, parts), "part int, keys array<long>, grams binary, owners binary")
    counts = dealt.groupBy("part").applyInArrow(_count_repeated, "set_key long, repeated long")
    counts = counts.groupBy("set_key").agg(F.sum("repeated").alias("repeated"))
    return stored(firsts.join(counts, "set_key").where(100 * F.col("repeated") >= percent * F.col("n"))
                  .select("set_key", F.col("first").alias("id"), "n"), "candidates")


def _cluster_group(percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("id")
        lists = table["tokens"].combine_chunks()
        ids = table["id"].to_numpy()
        offsets = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        root = cluster_sets(lists.flatten().to_numpy(), offsets, percent)
        return pa.table({"a": ids, "b": ids[root]})
    return run


def link_similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                       percent: int = 75) -> DataFrame:
    """(id, n_shingles, component_id) for every row: near-duplicates share a component.

    A text's set holds its distinct runs of ``width`` words, with A-Z as a-z; a text with
    fewer words has one run. Two texts are linked if their sets' intersection is at least
    ``percent`` % of their union. ``component_id`` is the smallest id that links lead to.

    Texts with equal sets are one set from the start, however many they are. Null and empty
    texts, and texts of white space, have no run and are linked with nothing. Ids are
    distinct integers. Other columns are ignored. An empty table gives an empty result.

    A group of candidates with more than ``GROUP_GRAMS`` n-grams is compared in pairs of
    blocks, so that no task holds it whole.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = stored(texts.mapInArrow(_set_keys(width), "id long, set_key long, n long"), "set_keys")
    firsts = found.where("n > 0").groupBy("set_key").agg(F.min("id").alias("first"), F.min("n").alias("n"))
    candidates = _candidates(texts, firsts, width, percent)
    sets = stored(texts.join(small_side(candidates.select("id")), "id").select("id", "text")
                  .mapInArrow(_sets(width), "id long, set_key long, tokens array<long>"), "sets")

    # In order of frequency, an n-gram in the prefixes of two sets makes them candidates of each other.
    tokens = sets.select("set_key", F.explode("tokens").alias("token"))
    frequency = tokens.groupBy("token").count().where("count > 1")
    repeated = (tokens.join(frequency, "token").groupBy("set_key")
                .agg(F.sort_array(F.collect_list(F.struct("count", "token"))).alias("ordered")).join(candidates, "set_key"))
    length = F.size("ordered") - F.ceil(percent * F.col("n") / 100) + 1  # those that occur once come first and link nothing
    prefixes = repeated.select("set_key", F.slice("ordered", 1, F.greatest(length, F.lit(0)).cast("int")).alias("prefix"))
    tokens = stored(prefixes.select("set_key", F.explode_outer("prefix.token").alias("token")).where("token is not null"), "prefixes")
    least = tokens.groupBy("token").agg(F.min("set_key").alias("least"), F.max("set_key").alias("most")).where("least < most")
    shared = stored(tokens.join(least.select("token", "least"), "token"), "shared_tokens")
    groups = connected_components(shared.select(F.col("set_key").alias("a"), F.col("least").alias("b")).distinct())
    members = stored(groups.join(candidates, groups["node"] == candidates["set_key"])
                     .select("set_key", "component", F.col("id").alias("first"), "n"), "members")

    # A group is compared in pairs of blocks, or by shared n-gram where this copies fewer n-grams.
    spread = members.join(shared.groupBy("set_key").agg(F.count("token").alias("times")), "set_key")
    copies = F.ceil(F.sum("n") / GROUP_GRAMS) * F.sum("n")
    whole = spread.groupBy("component").agg((copies <= F.sum(F.col("n") * F.col("times"))).alias("whole"))
    members = members.join(whole, "component")
    whole = members.where("whole").select(F.col("component").alias("unit"), "first", "n")
    by_token = (members.where("not whole").join(shared, "set_key")
                .select((-F.col("token")).alias("unit"), "first", "n"))
    placed = whole.unionByName(by_token)
    blocks = placed.groupBy("unit").agg(F.ceil(F.sum("n") / GROUP_GRAMS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int")
    placed = stored(
        placed.join(blocks, "unit").withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("unit", "first", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right")), "groups")

    links = (placed.join(sets, placed["first"] == sets["id"]).select("unit", "left", "right", "id", "tokens")
             .groupBy("unit", "left", "right").applyInArrow(_cluster_group(percent), "a long, b long"))
    linked = connected_components(links)

    component = firsts.join(linked, firsts["first"] == linked["node"], "left").select(
        "set_key", F.coalesce("component", "first").alias("component"))
    return (found.join(component, "set_key", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id")))


def near_duplicate_components(spark, folder: str) -> DataFrame:
    """Near-duplicate components of the ``documents`` table."""
    return link_similar_texts(read_table(spark, folder, "documents"))
