"""A Merkle manifest of a dataset: one root digest for all rows, and a proof for each of them.

Every row is a leaf. Within a group (a source, say), rows stand in the order of their ids; ``fanout`` neighbours at a time
become one node, until one node is left, the group's root. The groups' roots, ordered by group, become
the dataset's root in the same way. Whoever knows that root can check a single row with the row's proof: the
digests that stood beside it on its way up.

Proofs are built by pointer jumping. Every node first knows its siblings and its parent. In each round a
node joins the node that it points to, appends that node's siblings and points where that one pointed, so the
distance doubles: rows reach the root after as many joins as the logarithm of the tree's height. Only nodes that another one
still points to take part, so the tables that the rows join shrink with every round.

A digest is the lowercase hex SHA-256 of concatenated inputs. Nulls are allowed in every column: a null group is a group
of its own and comes first, null ids come first in their group, and rows that repeat an id are ordered by their digest. An empty table
gives an empty manifest; a single row is its own root with an empty proof.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialframe.llm.tables import stored
from trialframe.session import table_path

FANOUT = 3
#: Tables proven to be smaller than this many bytes are sent to all executors instead of shuffling the other side.
BROADCAST_BYTES = 8 << 20
#: Bytes that a node takes besides its proof, and that each level adds to the proof.
_NODE_BYTES, _STEP_BYTES = 160, 48
_PATH = "array<struct<before:binary,after:binary>>"


def record_digest(*values: Column) -> Column:
    """A row's digest: each value as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts]).cast("binary"), 256)


def _joined(digests: Column) -> Column:
    """The digest of binary digests, which are hashed as hex text."""
    return F.unhex(F.sha2(F.lower(F.hex(digests)).cast("binary"), 256))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a row's digest leads to by the proof ``path``."""
    return F.lower(F.hex(F.aggregate(path, F.unhex(leaf), lambda node, step: _joined(F.concat(step["before"], node, step["after"])))))


def proof_digest(path: Column) -> Column:
    """The digest of all digests in a proof, from the row upwards and from left to right."""
    steps = F.transform(path, lambda step: F.lower(F.hex(F.concat(step["before"], step["after"]))))
    return F.sha2(F.array_join(steps, "").cast("binary"), 256)


def numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Add each row's ``place`` in its group (from 0), the group's ``size``, and ``tree``, which rises with the group.

    Rows are sorted over all tasks, and only the number of rows by group and task is summed, so a group may be of any size.
    """
    keys = [group, *order, "tie"]
    placed = stored(rows.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*keys)
                    .sortWithinPartitions(*keys).drop("tie").withColumn("at", F.monotonically_increasing_id()), "merkle_order")
    part = F.shiftright("at", 33)  # above the row's number within its task
    counts = placed.groupBy(F.col(group).alias("of"), part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("of")
    before = F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    spans = counts.select("of", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                          F.min("first").over(whole).alias("tree"), F.sum("n").over(whole).alias("size"))
    return placed.join(spans, F.col(group).eqNullSafe(F.col("of")) & (part == F.col("part"))).select(
        *rows.columns, "tree", (F.col("at") + F.col("shift")).alias("place"), "size")


def _grouped(nodes: DataFrame, fanout: int, job: str) -> DataFrame:
    """Runs of neighbouring nodes, each stored with its members."""
    members = F.array_sort(F.collect_list(F.struct("rank", "digest", "tree", "place", "row")))
    return stored(nodes.groupBy("run_tree", F.floor(F.col("rank") / fanout).alias("run"))
                  .agg(F.first("size").alias("size"), members.alias("members")), job)


def _parents(runs: DataFrame, fanout: int) -> DataFrame:
    digests = F.aggregate("members", F.lit(b""), lambda all_, member: F.concat(all_, member["digest"]))
    digest = F.when(F.col("size") == 1, F.get("members", F.lit(0))["digest"]).otherwise(_joined(digests))
    return runs.select(F.col("run_tree").alias("tree"), F.col("run").alias("place"), "run_tree", F.col("run").alias("rank"),
                       F.ceil(F.col("size") / fanout).alias("size"), digest.alias("digest"), F.lit(None).cast("int").alias("row"))


def _steps(runs: DataFrame, top_of_group: bool) -> DataFrame:
    """Every node with its siblings, pointing to its parent. A node that is alone in its tree has no sibling step."""
    nodes = runs.select("size", "run_tree", "run", "members", F.explode("members").alias("own"))

    def beside(chosen) -> Column:
        return F.aggregate(F.filter("members", chosen), F.lit(b""), lambda all_, member: F.concat(all_, member["digest"]))

    step = F.struct(beside(lambda member: member["rank"] < F.col("own.rank")).alias("before"),
                    beside(lambda member: member["rank"] > F.col("own.rank")).alias("after"))
    return nodes.select(
        "own.tree", "own.place", "own.row", "own.digest", F.col("run_tree").alias("up_tree"), F.col("run").alias("up_place"),
        F.when(F.col("size") == 1, F.array().cast(_PATH)).otherwise(F.array(step)).alias("path"),
        (F.col("own.digest") if top_of_group else F.lit(None).cast("binary")).alias("subroot"), F.lit(None).cast("binary").alias("root"))


def _jump(near: DataFrame, far: DataFrame, far_bytes: int) -> DataFrame:
    """Let nodes point to where the nodes pointed that they pointed to."""
    far = far.select(F.col("tree").alias("t"), F.col("place").alias("p"), F.struct("up_tree", "up_place", "path", "subroot", "root").alias("far"))
    if far_bytes <= BROADCAST_BYTES:
        far = F.broadcast(far)
    return near.join(far, (F.col("up_tree") == F.col("t")) & (F.col("up_place") == F.col("p"))).select(
        "tree", "place", "row", "digest", F.col("far.up_tree").alias("up_tree"), F.col("far.up_place").alias("up_place"),
        F.concat("path", "far.path").alias("path"), F.coalesce("subroot", "far.subroot").alias("subroot"), F.col("far.root").alias("root"))


def _height(size: int, fanout: int) -> int:
    levels = 0
    while size > 1:
        size, levels = -(-size // fanout), levels + 1
    return levels


def merkle_proofs(rows: DataFrame, id_col: str = "doc_id", group_col: str = "source", leaf_col: str = "leaf",
                  fanout: int = FANOUT) -> DataFrame:
    """Each row as a struct ``row``, with its ``subroot``, the ``root`` and its proof ``path``.

    ``leaf_col`` has the rows' digests (see ``record_digest``). All columns of ``rows`` are moved, so give only those needed.
    """
    leaves = stored(rows.select(F.struct("*").alias("row"), rows[group_col].alias("source"), rows[id_col].alias("id"),
                                F.unhex(rows[leaf_col]).alias("digest")), "merkle_leaves")
    nodes = numbered(leaves, "source", ["id", "digest"]).drop("source", "id").withColumns({"run_tree": F.col("tree"), "rank": F.col("place")})
    trees = stored(nodes.filter("place = 0").select("tree", "size", F.lit(0).alias("all")), "merkle_groups")
    count, largest, total = trees.agg(F.count("*"), F.max("size"), F.sum("size")).first()
    height = _height(largest or 0, fanout)
    levels, bounds = [], []
    for level in range(height + _height(count, fanout)):
        if level == height:  # from here on, the groups' roots are the neighbours
            ranks = numbered(trees.select("tree", "all").withColumnRenamed("tree", "group_tree"), "all", ["group_tree"])
            nodes = nodes.drop("run_tree", "rank", "size").join(
                ranks.select(F.col("group_tree").alias("tree"), F.lit(-1).cast("bigint").alias("run_tree"), F.col("place").alias("rank"), "size"), "tree")
        runs = _grouped(nodes, fanout, "merkle_level")
        levels.append(_steps(runs, level == height))
        bounds.append(total // fanout**level + count)
        nodes = _parents(runs, fanout)
    levels.append(nodes.select(
        "tree", "place", "row", "digest", F.lit(None).cast("bigint").alias("up_tree"), F.lit(None).cast("bigint").alias("up_place"),
        F.array().cast(_PATH).alias("path"), (F.col("digest") if len(levels) == height else F.lit(None).cast("binary")).alias("subroot"),
        F.col("digest").alias("root")))
    bounds.append(1)
    distance = 1
    while len(levels) > 1:
        sizes = [bound * (_NODE_BYTES + (fanout - 1) * _STEP_BYTES * distance) for bound in bounds]
        levels = [_jump(levels[i], levels[i + 1], sizes[i + 1]) if i + 1 < len(levels) else levels[i] for i in range(0, len(levels), 2)]
        bounds, distance = bounds[::2], 2 * distance
    return levels[0].select("row", F.lower(F.hex("subroot")).alias("subroot"), F.lower(F.hex("root")).alias("root"), "path")


def tampering_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in the manifest, and whether a copy that lost line breaks would be noticed.

    Half of the documents, chosen by a checksum of their ids, are checked as if their line breaks had been
    deleted, the others as they are. A document without line breaks is then still what it was.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.lit(False))

    def digest(text: Column) -> Column:
        return record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    rows = docs.select("doc_id", "source", digest(F.col("text")).alias("leaf"),
                       F.when(changed, digest(F.replace("text", F.lit("\n"), F.lit("")))).alias("changed_leaf"))
    root = folded(F.coalesce("row.changed_leaf", "row.leaf"), F.col("path"))
    return merkle_proofs(rows).select(
        "row.doc_id", "row.leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"), root.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
