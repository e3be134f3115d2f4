"""Near-duplicate detection by a set similarity join over chosen paths of minwise tokens."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.blocks import blocks
from tidemark.llm.components import connected_components
from tidemark.llm.tables import broadcast_if_small, text_key, without, written
from tidemark.llm.words import minwise, mix, shingles

TREES = 8
BRANCHES = 2
LEVELS = 3
LEAF = 2048
SKETCH = 64
BLOCK = 64
#: Counters of how often tokens occur; tokens share them, which changes their order, not what is found.
COUNTERS = 2**20

_SKETCH = "struct<n:bigint,digest:bigint,second:bigint,roots:array<bigint>,sketch:binary>"
_ARROW_SKETCH = pa.struct([
    ("n", pa.int64()), ("digest", pa.int64()), ("second", pa.int64()), ("roots", pa.list_(pa.int64())), ("sketch", pa.binary())
])


def sketch(text: bytes) -> dict:
    """A set's size, two digests, the first token of each tree and the sketch that later branches choose from."""
    tokens = shingles(text)
    if len(tokens) == 0:
        return {"n": 0, "digest": 0, "second": 0, "roots": [], "sketch": b""}
    first = minwise(tokens, TREES + SKETCH)
    roots = mix(first[:TREES] ^ np.arange(1, TREES + 1, dtype=np.uint64)).view(np.int64)
    digest = int(mix(tokens).sum(dtype=np.uint64).view(np.int64))
    second = int(np.bitwise_xor.reduce(mix(tokens ^ np.uint64(0x5851F42D4C957F2D))).view(np.int64))
    return {"n": len(tokens), "digest": digest, "second": second, "roots": roots.tolist(), "sketch": first[TREES:].astype("<u2").tobytes()}


def _sketches(text: Column) -> Column:
    @F.arrow_udf(_SKETCH)
    def sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (batch[part] for batch in batches for part in blocks(batch)):
            yield pa.array([sketch(t.as_py() or b"") for t in texts], _ARROW_SKETCH)

    return sketches(F.encode(text, "UTF-8"))


def _token_sets(text: Column) -> Column:
    @F.arrow_udf("array<bigint>")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (batch[part] for batch in batches for part in blocks(batch)):
            yield pa.array([shingles(t.as_py() or b"").view(np.int64) for t in texts], pa.list_(pa.int64()))

    return tokens(F.encode(text, "UTF-8"))


def strongest_links(ids: list[bytes], sketches: np.ndarray, least: float) -> list[dict]:
    """Links a node's sets by the strongest estimated similarities that hold it together.

    Every set joins the others through its most similar one (a maximum spanning
    forest), so a node of n sets has at most n - 1 links, however alike they are.
    """
    n = len(ids)
    best, via = np.full(n, -1.0), np.zeros(n, np.int64)
    open_sets = np.ones(n, bool)
    links, at = [], 0
    for _ in range(n - 1):
        open_sets[at] = False
        alike = (sketches == sketches[at]).mean(axis=1)
        better = open_sets & (alike > best)
        best[better], via[better] = alike[better], at
        at = int(np.where(open_sets, best, -2.0).argmax())
        if best[at] >= least:
            links.append({"a": ids[at], "b": ids[via[at]]})
    return links


def _leaf_links(members: Column, least: float) -> Column:
    kind = pa.list_(pa.struct([("a", pa.binary()), ("b", pa.binary())]))

    @F.arrow_udf("array<struct<a:binary,b:binary>>")
    def links(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for nodes in batches:
            out = []
            for node in nodes:
                fields = node.values
                packed = b"".join(fields.field("sketch").to_pylist())
                out.append(strongest_links(fields.field("id").to_pylist(), np.frombuffer(packed, "<u2").reshape(len(fields), -1), least))
            yield pa.array(out, kind)

    return links(members)


def _possible_links(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``(a, b)`` of sets that meet in a leaf of a tree and look similar enough by their sketches."""
    least = max(0.0, threshold - 5 * (threshold * (1 - threshold) / SKETCH) ** 0.5)
    nodes = sets.select(F.explode("roots").alias("node"), "id", "sketch")
    found = []
    for level in range(LEVELS + 1):
        sizes = written(nodes.groupBy("node").agg(F.count("*").alias("size")).where(F.col("size") > 1), "node-sizes")
        nodes = written(nodes.join(sizes, "node"), "nodes")
        crowded = nodes.where(F.col("size") > LEAF)
        leaves = nodes.where(F.col("size") <= LEAF)
        if level == LEVELS:
            leaves = leaves.select("node", "id", "sketch").union(_tiles(crowded))
        members = F.collect_list(F.struct("id", "sketch")).alias("members")
        links = leaves.groupBy("node").agg(members).select(F.explode(_leaf_links(F.col("members"), least)).alias("link"))
        found.append(written(links.select("link.*"), "possible-links"))
        if level == LEVELS or crowded.isEmpty():
            break
        compared = written(_with_first(crowded), "compared-with-first")
        found.append(compared.where((F.col("alike") >= least) & (F.col("id") != F.col("first"))).select(F.col("id").alias("a"), F.col("first").alias("b")))
        apart = compared.where((F.col("alike") < threshold) | (F.col("id") == F.col("first")))
        nodes = apart.select(F.explode(_branches()).alias("node"), "id", "sketch")
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return written(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "possible-links")


def _with_first(crowded: DataFrame) -> DataFrame:
    """Crowded nodes' sets, each with the node's ``first`` set and how ``alike`` the two look.

    Near copies of the first one are linked to it and needn't branch on: what
    is similar to them is similar enough to the first to share its cluster,
    and links inside a cluster are completed later.
    """
    firsts = crowded.groupBy("node").agg(F.min(F.struct("id", "sketch")).alias("least"))
    firsts = broadcast_if_small(written(firsts.select("node", F.col("least.id").alias("first"), F.col("least.sketch").alias("of_first")), "first-sets"))

    @F.arrow_udf("double")
    def alike(sketches: pa.Array, others: pa.Array) -> pa.Array:
        a, b = (np.frombuffer(b"".join(x.to_pylist()), "<u2").reshape(-1, SKETCH) for x in (sketches, others))
        return pa.array((a == b).mean(axis=1))

    return crowded.join(firsts, "node").select("node", "id", "sketch", "first", alike("sketch", "of_first").alias("alike"))


def _branches() -> Column:
    """The child nodes of a set: the node chooses coordinates, the set's tokens there name the children."""
    children = []
    for i in range(BRANCHES):
        chosen = F.pmod(F.xxhash64("node", F.lit(i)), F.lit(SKETCH)).cast("int")
        children.append(F.xxhash64("node", F.lit(i), F.substring(F.col("sketch"), 2 * chosen + 1, F.lit(2))))
    return F.array(*children)


def _tiles(crowded: DataFrame) -> DataFrame:
    """Nodes that branching left crowded, as all pairs of blocks of their sets, so that none goes unseen."""
    blocks = F.ceil(2 * F.col("size") / LEAF).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    dealt = crowded.select("node", "id", "sketch", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    return dealt.select(F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias("node"), "id", "sketch")


def _confirmed(pairs: DataFrame, tokens: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets reach ``percent`` of Jaccard similarity."""
    a = tokens.select(F.col("id").alias("a"), F.col("tokens").alias("of_a"))
    b = tokens.select(F.col("id").alias("b"), F.col("tokens").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - shared
    return pairs.join(a, "a").join(b, "b").where(100 * shared >= percent * union).select("a", "b")


def rarest(tokens: np.ndarray, counts: np.ndarray, percent: int) -> list[dict]:
    """The tokens, rarest first, that a set of ``percent`` similarity must share some of.

    Two such sets have a token in common that is listed for both, and is
    ``early`` for the smaller one.
    """
    n = len(tokens)
    order = np.lexsort((tokens, counts[tokens % len(counts)]))
    listed = n + 1 + -percent * n // 100
    early = n + 1 + -2 * percent * n // (100 + percent)
    return [{"token": t, "early": i < early} for i, t in enumerate(tokens[order[:listed]].tolist())]


def _near_other_parts(members: DataFrame, percent: int) -> DataFrame:
    """The ``id`` of each set that may have a link to another part, by the rare tokens that they would share."""
    slots = members.select(F.explode("tokens").alias("token")).groupBy(F.pmod("token", F.lit(COUNTERS)).alias("slot")).count()
    found = slots.toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[found["slot"].to_numpy()] = found["count"].to_numpy()
    kind = pa.list_(pa.struct([("token", pa.int64()), ("early", pa.bool_())]))

    @F.arrow_udf("array<struct<token:bigint,early:boolean>>")
    def rare(sets: pa.Array) -> pa.Array:
        return pa.array([rarest(np.array(s.as_py(), np.int64), counts, percent) for s in sets], kind)

    listed = written(members.select("id", "part", F.inline(rare("tokens"))), "rare-tokens")
    shared = listed.groupBy("token").agg(F.min("part").alias("one"), F.max("part").alias("other"), F.bool_or("early").alias("early"))
    return listed.join(shared.where("early AND one < other"), "token", "left_semi").select("id").distinct()


def _held_by_pairs(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """``id, cluster, part`` of the sets in clusters of several parts.

    ``parts`` has the sets that links join, with their ``part``; any other set is a
    part of its own. A cluster is what ``pairs`` that are no links hold together.
    """
    of_a, of_b = (parts.select(F.col("id").alias(end), F.col("part").alias(f"of_{end}")) for end in "ab")
    ends = pairs.join(of_a, "a", "left").join(of_b, "b", "left").select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b"))
    clusters = connected_components(ends).select(F.col("node").alias("part"), F.col("root").alias("cluster"))
    return written(clusters.join(parts, "part", "left").select(F.coalesce("id", "part").alias("id"), "cluster", "part"), "cluster-parts")


def _missed_links(clusters: DataFrame, tokens: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of parts of a cluster with a link that its strongest links left out.

    ``clusters`` has ``id, cluster, part``. Sets without enough rare tokens in
    common with another part can't have such a link. Of the others, all
    outside a cluster's main part meet all of the cluster, in tiles of
    ``BLOCK`` by ``BLOCK``.
    """
    split = clusters.groupBy("cluster").agg(F.count("*").alias("all")).where("all > 2").select("cluster")
    members = clusters.join(split, "cluster").join(tokens, "id")
    near = written(_near_other_parts(members, percent), "near-other-parts")
    clusters = written(clusters.join(near, "id", "left_semi"), "near-other-parts")
    members = clusters.join(_split(clusters), "cluster").join(tokens, "id")
    rest_blocks = F.ceil((F.col("all") - F.col("most")) / BLOCK).cast("int")
    all_blocks = F.ceil(F.col("all") / BLOCK).cast("int")
    hashed = F.xxhash64("id")

    def dealt(rows: DataFrame, row: Column, column: Column, rest: bool) -> DataFrame:
        return rows.select("cluster", row.alias("row"), column.alias("column"), F.struct("id", "part", "tokens", F.lit(rest).alias("rest")).alias("m"))

    rest = dealt(members.where(F.col("part") != F.col("main")), F.pmod(hashed, rest_blocks).cast("int"), F.explode(F.sequence(F.lit(0), all_blocks - 1)), True)
    every = dealt(members, F.explode(F.sequence(F.lit(0), rest_blocks - 1)), F.pmod(hashed, all_blocks).cast("int"), False)
    kind = pa.list_(pa.struct([("a", pa.binary()), ("b", pa.binary())]))

    @F.arrow_udf("array<struct<a:binary,b:binary>>")
    def links(tiles: pa.Array) -> pa.Array:
        return pa.array([_tile_links(t.as_py(), percent) for t in tiles], kind)

    tiles = rest.union(every).groupBy("cluster", "row", "column").agg(F.collect_list("m").alias("members"))
    return tiles.select(F.explode(links("members")).alias("link")).select("link.*")


def _split(clusters: DataFrame) -> DataFrame:
    """Clusters of several parts, with their main part and sizes."""
    parts = clusters.groupBy("cluster", "part").agg(F.count("*").alias("n"))
    main = parts.groupBy("cluster").agg(
        F.max(F.struct("n", "part"))["part"].alias("main"), F.sum("n").alias("all"), F.max("n").alias("most")
    )
    return broadcast_if_small(written(main.where(F.col("most") < F.col("all")), "split-clusters"))


def _tile_links(members: list[dict], percent: int) -> list[dict]:
    """The part of each set of the rest with each other part that it has a link to."""
    rest, every = [m for m in members if m["rest"]], [m for m in members if not m["rest"]]
    if not rest or not every:
        return []
    sizes = np.array([len(m["tokens"]) for m in every])
    owners = np.repeat(np.arange(len(every)), sizes)
    tokens = np.concatenate([np.array(m["tokens"], np.int64) for m in every])
    out = []
    for m in rest:
        shared = np.bincount(owners[np.isin(tokens, np.array(m["tokens"], np.int64))], minlength=len(every))
        linked = np.flatnonzero(100 * shared >= percent * (sizes + len(m["tokens"]) - shared))
        out += [{"a": m["part"], "b": other} for other in {every[i]["part"] for i in linked} - {m["part"]}]
    return out


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Classes of documents linked by similar text: ``(doc_id, n_shingles, component_id, kept)``.

    A document is the set of its 5-word shingles (of all its words, if fewer).
    Two are linked if their sets' Jaccard similarity is at least ``percent`` in
    a hundred; ``component_id`` is the smallest doc_id reachable over links and
    ``kept`` marks that document. Texts without words, and null texts, have no
    shingles and no links. Rows that share a doc_id are documents of their own.
    Rows without a doc_id are left without links.

    Documents with equal sets are represented by one. Independent trees branch
    the rest by minwise tokens: sets of similarity s share the first branch of
    a tree with probability s, so all ``TREES`` miss a pair at 0.85 once in
    four million. Crowded nodes branch on, small ones are compared exhaustively
    by sketches, and the links that hold a node together are confirmed on full
    sets. Where a cluster falls apart then, its sets are compared in full with
    those of other parts that share rare tokens with them.
    """
    return _found(docs, percent).select("doc_id", "n_shingles", "component_id", "kept")


def without_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``docs`` with one document of every class, the one of the smallest doc_id."""
    found = _found(docs, percent).where(~F.col("kept"))
    return without(docs, written(found.select("doc_id", "key"), "dropped-near-duplicates"))


def _found(docs: DataFrame, percent: int) -> DataFrame:
    read = docs.select("doc_id", text_key(F.col("text")).alias("key"), _sketches(F.col("text")).alias("s"))
    read = written(read.select("doc_id", "key", "s.*"), "sketches")
    same = F.concat(*(F.lpad(F.hex(c), 16, "0") for c in ("digest", "second")))
    read = read.withColumn("id", F.when((F.col("n") > 0) & F.col("doc_id").isNotNull(), F.unhex(same)))
    sets = read.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.min(F.struct("doc_id", "key")).alias("first"), F.any_value("roots").alias("roots"), F.any_value("sketch").alias("sketch")
    )
    sets = written(sets, "different-sets")
    pairs = _possible_links(sets.drop("first"), percent / 100)

    firsts = sets.select("id", "first.*")
    paired = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    wanted = broadcast_if_small(written(firsts.join(paired, "id", "left_semi"), "paired-documents"))
    texts = docs.select("doc_id", text_key(F.col("text")).alias("key"), "text").join(wanted, ["doc_id", "key"])
    tokens = written(texts.select("id", _token_sets(F.col("text")).alias("tokens")), "token-sets")
    found = connected_components(_confirmed(pairs, tokens, percent))
    parts = written(found.select(F.col("node").alias("id"), F.col("root").alias("part")), "parts")

    rooted = firsts.join(parts, "id", "left").withColumn("root", F.coalesce("part", "id"))
    clusters = _held_by_pairs(pairs, parts)
    if not clusters.isEmpty():
        joined = connected_components(_missed_links(clusters, tokens, percent))
        joined = joined.select(F.col("node").alias("root"), F.col("root").alias("joined"))
        rooted = rooted.join(joined, "root", "left").withColumn("root", F.coalesce("joined", "root"))
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component"))
    component = written(rooted.join(smallest, "root").select("id", "component"), "components")
    rows = read.join(component, "id", "left")
    component_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return rows.select(
        "doc_id", "key", F.col("n").alias("n_shingles"), component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )
