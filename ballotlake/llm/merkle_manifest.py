"""A Merkle manifest of a table: one hash for everything, and for each row a proof that it belongs to it.

Rows become leaves, and each group of rows (one language, say) is a tree of its own; the tops of these
trees, ordered by group, are the leaves of one more tree. A parent's children are spread into slot
columns by conditional aggregates. Hashing the joined columns gives the parent; leaving out a child's
own column gives its siblings, which are its proof at that level. One grouping spreads the children of
several levels at once, so a tree of a billion leaves needs eight groupings, and only every sixteenth
row of a proof is ever joined. No group is ever gathered in one task.

Hashes are lowercase hex SHA-256 and are joined as text. A run of fewer children, even of one, becomes
their hash; a tree of one leaf is that leaf. Leaves are ordered by the order column (null first), equal
ones by their hash, so repeated rows have proofs of their own. An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlake.operators.ordering import number_rows
from ballotlake.session import materialize, new_run_dir, small_side

FANOUT = 2
#: Levels that one grouping folds: FANOUT ** LEVELS slot columns.
LEVELS = 4
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """The hash of the joined parts; missing ones count as empty."""
    return F.sha2(F.concat_ws("", *parts), 256)


def leaf_hash(*values: Column) -> Column:
    """The hash of a row: each value as its UTF-8 byte count, a colon and its text, or a dash for null."""
    written = [F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")) for v in values]
    return digest(*(F.coalesce(w, F.lit("-")) for w in written))


def spread_children(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """One row for each ancestor `levels` above the nodes (tree, at, size, hash, item).

    It has its own tree, at, size and hash, and `children`: the slot, item and proof of each of its nodes.
    """
    width = fanout**levels
    pivot = [F.expr(f"max(CASE WHEN at % {width} = {j} THEN struct(hash, item) END) AS slot{j}") for j in range(width)]
    rows = nodes.groupBy("tree", F.expr(f"at div {width} AS at"), "size").agg(*pivot)
    hashes = [f"slot{j}.hash" for j in range(width)]
    for k in range(levels):  # a column for each node of each level in between
        runs = [hashes[i : i + fanout] for i in range(0, len(hashes), fanout)]
        made = []
        for p, run in enumerate(runs):
            # The level above exists as long as this one has several nodes.
            made.append(f"CASE WHEN size = 1 THEN {run[0]} WHEN {run[0]} IS NOT NULL THEN sha2(concat_ws('', {', '.join(run)}), 256) END AS hash{k}_{p}")
            for i in range(len(run)):
                before, after = (", ".join(["''", *part]) for part in (run[:i], run[i + 1 :]))
                made.append(f"CASE WHEN size > 1 THEN struct(concat_ws('', {before}) AS before, concat_ws('', {after}) AS after) END AS proof{k}_{p * fanout + i}")
        rows = rows.selectExpr("*", *made).withColumn("size", F.expr(f"(size + {fanout - 1}) div {fanout}"))
        hashes = [f"hash{k}_{p}" for p in range(len(runs))]
    proof = lambda j: ", ".join(f"proof{k}_{j // fanout**k}" for k in range(levels))
    children = ", ".join(f"CASE WHEN slot{j} IS NOT NULL THEN struct({j} AS slot, slot{j}.item AS item, array_compact(array({proof(j)})) AS proof) END" for j in range(width))
    return rows.selectExpr("tree", "at", "size", f"{hashes[0]} AS hash", f"array_compact(array({children})) AS children")


def fold(nodes: DataFrame, fanout: int = FANOUT, levels: int = LEVELS) -> tuple[DataFrame, DataFrame]:
    """The top of each tree (tree, hash) and every node's item with its proof (tree, item, proof).

    nodes: tree, at (0, 1, ... in each tree), size (nodes of the tree), hash and item (any columns, or null).
    """
    spark = nodes.sparkSession
    folder = new_run_dir(spark, "merkle_manifest")
    most, passes = nodes.agg(F.max("size")).first()[0] or 1, []
    while most > 1 or not passes:
        path = f"{folder}/{len(passes)}"
        spread_children(nodes, fanout, levels).write.parquet(path)
        passes.append(spark.read.parquet(path))
        nodes = passes[-1].select("tree", "at", "size", "hash", F.lit(None).alias("item"))
        most = -(-most // fanout**levels)
    above = None
    for rows in reversed(passes):  # from the top down: each node's proof goes on with its ancestor's
        if above is None:
            rows = rows.withColumn("above", F.array().cast(PROOF))
        else:
            rows = rows.join(above, ["tree", "at"])
        children = rows.select("tree", "at", "above", F.explode("children").alias("c"))
        at = F.col("at") * fanout**levels + F.col("c.slot")
        found = children.select("tree", at.alias("at"), F.col("c.item").alias("item"), F.concat("c.proof", "above").alias("above"))
        above = found.drop("item")
    return nodes.select("tree", "hash"), found.select("tree", "item", F.col("above").alias("proof"))


def prove(leaves: DataFrame, group: str = "lang", order: str = "doc_id", fanout: int = FANOUT) -> DataFrame:
    """All rows of `leaves` (its columns include leaf) with subroot, root and proof, from the leaf to the root."""
    spark = leaves.sparkSession
    folder = new_run_dir(spark, "merkle_manifest")
    leaves.write.parquet(f"{folder}/leaves")
    leaves = spark.read.parquet(f"{folder}/leaves")
    placed = number_rows(leaves.select(F.struct(*leaves.columns).alias("item")), [F.col(f"item.{c}") for c in (group, order, "leaf")], "place")
    groups = placed.groupBy(F.col(f"item.{group}").alias("name")).agg(F.min("place").alias("first"), F.count("*").alias("size"))
    groups = materialize(number_rows(groups, [F.col("name")], "tree"))
    nodes = placed.join(small_side(groups), F.col(f"item.{group}").eqNullSafe(F.col("name")))
    tops, proofs = fold(nodes.select("tree", (F.col("place") - F.col("first")).alias("at"), "size", F.col("item.leaf").alias("hash"), "item"), fanout)
    tops = materialize(tops)
    one_tree = tops.select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("at"), F.lit(tops.count()).cast("long").alias("size"), "hash", F.struct("tree", "hash").alias("item"))
    root, upper = fold(one_tree, fanout)
    root = root.select(F.col("hash").alias("root"))
    upper = upper.select(F.col("item.tree").alias("tree"), F.col("item.hash").alias("subroot"), F.col("proof").alias("upper")).crossJoin(F.broadcast(root))  # one row
    found = proofs.join(small_side(materialize(upper)), "tree")
    return found.select("item.*", "subroot", "root", F.concat("proof", "upper").alias("proof"))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda h, x: digest(x["before"], h, x["after"]))


def proof_digest(proof: Column) -> Column:
    """One hash of all siblings of a proof."""
    return F.sha2(F.array_join(F.transform(proof, lambda x: F.concat(x["before"], x["after"])), ""), 256)


def run_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prove all documents, and show that a changed character count is noticed in about every seventh."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    values = {c: F.col(c) for c in LEAF_COLUMNS}
    changed = leaf_hash(*(values | {"n_chars": F.col("n_chars") + 1}).values())
    chosen = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    rows = docs.select("doc_id", "lang", leaf_hash(*values.values()).alias("leaf"), F.when(chosen, changed).alias("changed"))
    proven = prove(rows).withColumn("folded_root", folded(F.coalesce("changed", "leaf"), F.col("proof")))
    return proven.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
