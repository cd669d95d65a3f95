"""A dataset's manifest as a Merkle tree, and proofs that climb it with a recursive query.

Every row is a leaf. The leaves of one group, such as a source, form a tree in order of
their ids; the groups' roots form the tree above them. Three neighbouring nodes at a time
become the hash of their digests, until one is left. Who holds the root can check any row
with the few digests beside its way up.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read_corpus, stored

FAN_OUT = 3
#: Levels between a stored node and the one it links to. A block of FAN_OUT ** SPAN nodes
#: is raised in one step, so few passes over the nodes build even the largest tree.
SPAN = 6
BLOCK = FAN_OUT ** SPAN

#: Number of the tree that holds the groups' roots; groups are numbered from 0.
TOP = -1

ROWS_SHIFT = 33  # monotonically_increasing_id: partition above, row within it below

def _siblings(so_far: str, path: str) -> str:
    """SQL: ``so_far`` and the digests beside the nodes of ``path``, in order."""
    return f"aggregate({path}, {so_far}, (all, s) -> concat(all, s.before, s.after))"


def _folded(digest: str, path: str) -> str:
    """SQL: where ``digest`` leads to along ``path``."""
    return f"""unhex(aggregate({path}, lower(hex({digest})),
        (h, s) -> sha2(concat(lower(hex(s.before)), h, lower(hex(s.after))), 256)))"""


#: Digests climb as bytes, half as long as their hex text, since every step moves all rows.
CLIMB_SQL = f"""
WITH RECURSIVE climb AS (
  SELECT leaf, subroot, parent, {_siblings("X''", "path")} AS siblings, {_folded("leaf.claim", "path")} AS digest
  FROM {{leaves}}
  UNION ALL
  SELECT c.leaf, coalesce(c.subroot, n.subroot), n.parent, {_siblings("c.siblings", "n.path")},
         {_folded("c.digest", "n.path")}
  FROM climb c JOIN {{nodes}} n ON c.parent = n.node
)
SELECT leaf.id, lower(hex(leaf.leaf)) AS leaf, lower(hex(subroot)) AS subroot,
       sha2(lower(hex(siblings)), 256) AS proof_sha256, lower(hex(digest)) AS folded_root
FROM climb WHERE parent IS NULL
"""


def row_hash(*fields: Column) -> Column:
    """SHA-256 of a row: each field as its UTF-8 byte count, a colon and its value; ``-`` for NULL."""
    def marked(field: Column) -> Column:
        value = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*map(marked, fields)), 256)


def numbered(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add ``number``: each row's place, from 0, in the order of all rows (NULL first).

    Rows are sorted in range partitions and stored; a partition's rows start after those
    of the partitions before it. No task sees more than one partition.
    """
    part = F.shiftright("row", ROWS_SHIFT)
    rows = stored(df.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("row", F.monotonically_increasing_id()), name)
    sizes = rows.groupBy(part.alias("part")).agg(F.count("*").alias("rows"))
    # One row per partition, and so a bounded window and broadcast.
    starts = sizes.select("part", (F.sum("rows").over(Window.orderBy("part")) - F.col("rows")).alias("start"))
    return rows.join(F.broadcast(starts), part == F.col("part")) \
        .withColumn("number", F.col("start") + F.col("row").bitwiseAND(F.lit((1 << ROWS_SHIFT) - 1))) \
        .drop("row", "part", "start")


def node_key(tree: Column, height: int, place: Column) -> Column:
    return F.struct(tree.alias("tree"), F.lit(height).alias("height"), place.alias("place"))


def raised(nodes: DataFrame, height: int) -> DataFrame:
    """Blocks of ``nodes`` with the digest they are raised to and their members' ways there.

    ``nodes`` has ``tree``, ``place`` in it, ``size`` of the tree at this height, ``digest`` and
    ``leaf``. Returns ``tree``, ``place`` and ``size`` of the block at the next height, ``digest``, and
    ``members``: ``node``, ``leaf``, ``parent`` and ``path``, the digests before and after each node on the way.
    """
    blocks = nodes.withColumn("block", F.expr(f"place div {BLOCK}")) \
        .groupBy("tree", "block", "size").agg(
            F.sort_array(F.collect_list(F.struct("place", "digest", "leaf"))).alias("nodes")) \
        .withColumn("level0", F.col("nodes")["digest"])
    for i in range(SPAN):
        level = F.col(f"level{i}")
        hashes = F.transform(F.sequence(F.lit(0), F.floor((F.size(level) - 1) / FAN_OUT).cast("int")), lambda run: F.sha2(
            F.array_join(F.slice(level, run * FAN_OUT + 1, F.lit(FAN_OUT)), ""), 256))
        # A tree is done once a single node is left; until then its last run may hold one node.
        blocks = blocks.withColumn(f"level{i + 1}", F.when(F.col("size") > FAN_OUT ** i, hashes).otherwise(level))

    def step(i: int, at: Column) -> Column:
        own = F.floor(at / FAN_OUT ** i).cast("int")
        run = F.slice(F.col(f"level{i}"), own - own % FAN_OUT + 1, F.lit(FAN_OUT))
        return F.struct(F.unhex(F.array_join(F.slice(run, F.lit(1), own % FAN_OUT), "")).alias("before"),
                        F.unhex(F.array_join(F.slice(run, own % FAN_OUT + 2, F.lit(FAN_OUT)), "")).alias("after"))

    tree, done = F.col("tree"), F.col("size") <= BLOCK
    steps = sum((F.col("size") > FAN_OUT ** i).cast("int") for i in range(SPAN))
    parent = F.when(~done, node_key(tree, height + 1, F.col("block"))) \
        .when(tree != TOP, node_key(F.lit(TOP).cast("long"), 0, tree))
    members = F.transform("nodes", lambda node, at: F.struct(
        node_key(tree, height, node["place"]).alias("node"), node["leaf"].alias("leaf"), parent.alias("parent"),
        F.when((tree == TOP) & F.lit(height == 0), F.unhex(node["digest"])).alias("subroot"),
        F.slice(F.array(*[step(i, at) for i in range(SPAN)]), F.lit(1), steps).alias("path")))
    return blocks.withColumn("members", members).select(
        "tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"),
        F.col(f"level{SPAN}")[0].alias("digest"), "members")


def build_trees(nodes: DataFrame, name: str) -> tuple[list[DataFrame], DataFrame]:
    """Raise every tree to its root: the member rows of each height, and one row per tree with its root."""
    heights, roots = [], []
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while True:
        blocks = stored(raised(nodes, len(heights)), f"{name}_{len(heights)}")
        heights.append(blocks.select(F.explode("members").alias("member")).select("member.*"))
        roots.append(blocks.where("size = 1").select("tree", "digest"))
        largest = -(-largest // BLOCK)
        if largest <= 1:
            break
        nodes = blocks.where("size > 1").select("tree", "place", "size", "digest", nodes_leaf(nodes))
    return heights, _union(roots)


def nodes_leaf(nodes: DataFrame) -> Column:
    """Only the lowest nodes are leaves; above them the column is NULL."""
    return F.lit(None).cast(nodes.schema["leaf"].dataType).alias("leaf")


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


@contextmanager
def unlimited_recursion(spark: SparkSession) -> Iterator[None]:
    """Let a recursive query return more than the default million rows."""
    key = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "-1")
    try:
        yield
    finally:
        spark.conf.set(key, before) if before is not None else spark.conf.unset(key)


def manifest_proofs(docs: DataFrame, leaf: Column, claim: Column, group_col: str = "source",
                    id_col: str = "doc_id") -> DataFrame:
    """Build the manifest of ``docs`` and check a claimed hash of every row against its root.

    ``leaf`` is a row's hash, ``claim`` the hash that another copy of the row has, see
    ``row_hash``. The built trees are stored as rows that link to their parents, and a recursive
    query takes every claim up to the root with the digests beside its way.

    Returns one row per row: ``id``, ``leaf``, ``subroot`` (of its group), ``root``, ``proof_sha256``
    (of the digests beside the way, in order), ``folded_root`` that the claim leads to, and ``verified``. Rows without a group form one, which comes first; rows
    without an id come first in their group. Rows that share an id are ordered by hash, and equal
    rows are leaves of their own. An empty table has no root and no rows.
    """
    spark = docs.sparkSession
    # Hashed once and stored: sorting into ranges reads its input twice.
    hashes = stored(docs.select(F.col(group_col).cast("string").alias("group"), F.col(id_col).alias("id"),
                                leaf.alias("leaf"), claim.alias("claim")), "row_hashes")
    rows = stored(numbered(hashes, ["group", "id", "leaf"], "leaves_in_order"), "numbered_leaves")
    groups = stored(numbered(rows.groupBy("group").agg(
        F.min("number").alias("first"), F.count("*").alias("size")), ["first"], "groups_in_order"), "groups")
    leaves = rows.join(groups.withColumnsRenamed({"group": "of", "number": "tree"}),
                       F.col("group").eqNullSafe(F.col("of"))) \
        .select("tree", (F.col("number") - F.col("first")).alias("place"), "size", F.col("leaf").alias("digest"),
                F.struct("id", F.unhex("leaf").alias("leaf"), F.unhex("claim").alias("claim")).alias("leaf"))
    heights, subroots = build_trees(leaves, "source_trees")
    top = subroots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"),
                          F.lit(groups.count()).alias("size"), "digest", nodes_leaf(leaves))
    top_heights, roots = build_trees(top, "top_tree")
    nodes = stored(_union(heights[1:] + top_heights).drop("leaf"), "manifest_nodes")
    root = roots.first()
    with unlimited_recursion(spark):
        climbed = stored(spark.sql(CLIMB_SQL, leaves=heights[0], nodes=nodes), "proofs")
    root_digest = F.lit(root["digest"] if root else None).cast("string")
    return climbed.select("id", "leaf", "subroot", root_digest.alias("root"), "proof_sha256", "folded_root",
                          (F.col("folded_root") == root_digest).alias("verified"))


def document_proofs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Proof of every document, checked on a copy in which every other document lost its line breaks."""
    docs = read_corpus(spark, source_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    altered = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    text = F.col("text")
    return manifest_proofs(
        docs, row_hash(*fields, text),
        row_hash(*fields, F.when(altered, F.replace(text, F.lit("\n"), F.lit(""))).otherwise(text))
    ).withColumnRenamed("id", "doc_id")
