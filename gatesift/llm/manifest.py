"""A Merkle tree over a table: one root digest for all rows, and a proof for each row.

Each group of rows (a language) has its own tree, and the roots of these trees
are the leaves of one more tree.  A row's place in its group, written with as
many digits as the tree has levels, names its path.

1. Rows are gathered in blocks of at most ``BLOCK_LEAVES`` leaves.  Within a
   block, grouping by all digits but the last turns each run of siblings into
   one node that nests them, then the next digit goes, until one struct holds
   the whole block.
2. The roots of the blocks are the leaves of the next layer, which has a
   thousandth of the rows.
3. Back from the top, every block hands the path of its own root down to its
   leaves: a transform over the nested structs collects all siblings, and an
   explode returns one row for each leaf.  Only the small table of block roots is joined, once a layer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatesift.llm.columns import read_documents
from gatesift.operators.ordering import dense_index
from gatesift.session import cut_lineage

#: Leaves that one nested struct holds, at most.
BLOCK_LEAVES = 1024

_NO_SIBLINGS = "array<struct<before:string,after:string>>"


def digest(*parts: Column | str) -> Column:
    """The SHA-256 of all parts, one behind the other, as lower-case hexadecimal text."""
    return F.sha2(F.concat(*parts), 256)


def tagged(value: Column) -> Column:
    """A value with its length in bytes before it, so that no two rows read alike; ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(proof, leaf, lambda node, run: digest(run["before"], node, run["after"]))


def _block(nodes: DataFrame, fan_out: int, levels: int, below: int) -> DataFrame:
    """Groups away ``levels`` digits of ``place``.  ``below`` levels lie under these nodes.

    ``nodes``: ``tree``, ``total`` (leaves of the whole tree), ``place``, ``digest``, ``own``.
    """
    digits = [f"digit{k}" for k in range(levels)]
    rows = nodes.select(
        "tree", "total", F.expr(f"place div {fan_out**levels}").alias("block"),
        *[F.expr(f"place div {fan_out**k} % {fan_out}").alias(d) for k, d in enumerate(digits)],
        F.struct("digest", "own").alias("node"),
    ).repartition("tree", "block")  # every grouping below keeps to these partitions
    for k, digit in enumerate(digits):
        run = F.transform(F.array_sort(F.collect_list(F.struct(F.col(digit).alias("digit"), F.col("node")))), lambda c: c["node"])
        rows = rows.groupBy("tree", "total", "block", *digits[k + 1 :]).agg(run.alias("run"))
        # A tree ends where a single node remains, which then stays as it is.
        joined = F.array_join(F.transform("run", lambda c: c["digest"]), "")
        ends = F.col("total") <= F.lit(fan_out ** (below + k))
        node = F.struct(F.when(ends, F.get("run", F.lit(0))["digest"]).otherwise(digest(joined)).alias("digest"), F.col("run"))
        rows = rows.select("tree", "total", "block", *digits[k + 1 :], node.alias("node"))
    return rows


def _leaves(node: Column, path: Column, total: Column, fan_out: int, level: int, below: int) -> Column:
    """All leaves under a nested node, each with its siblings from the bottom up."""
    if level == 0:
        return F.array(F.struct(node["own"].alias("own"), path.alias("path")))
    digests = F.transform(node["run"], lambda c: c["digest"])

    def under(child: Column, i: Column) -> Column:
        run = F.struct(
            F.array_join(F.slice(digests, F.lit(1), i), "").alias("before"),
            F.array_join(F.slice(digests, i + 2, F.lit(fan_out)), "").alias("after"),
        )
        here = F.when(total > F.lit(fan_out ** (below + level - 1)), F.array(run)).otherwise(F.array())
        return _leaves(child, F.concat(here, path), total, fan_out, level - 1, below)

    return F.flatten(F.transform(node["run"], under))


def _proofs(nodes: DataFrame, largest: int, fan_out: int, roots) -> DataFrame:
    """``own``, ``path`` and the columns of ``roots`` for each node.

    ``largest`` is the number of leaves of the largest tree.  ``roots`` takes
    ``tree`` and ``digest`` of every finished tree, and returns ``tree``, ``path`` and what else is known of it.
    """
    levels = 1
    while fan_out ** (levels + 1) <= BLOCK_LEAVES:
        levels += 1

    def layer(nodes: DataFrame, below: int) -> DataFrame:
        blocks = cut_lineage(_block(nodes, fan_out, levels, below))
        tops = blocks.select("tree", "total", F.col("block").alias("place"), F.col("node.digest").alias("digest"))
        if fan_out ** (below + levels) >= largest:
            above = roots(tops.select("tree", "digest")).withColumn("place", F.lit(0).cast("long"))
        else:
            above = layer(tops.withColumn("own", F.col("place")), below + levels).withColumnRenamed("own", "place")
        found = blocks.join(above, (blocks["tree"] == above["tree"]) & (blocks["block"] == above["place"])).drop(above["tree"])
        leaves = _leaves(F.col("node"), F.col("path"), F.col("total"), fan_out, levels, below)
        rest = [c for c in above.columns if c not in ("tree", "place", "path")]
        return found.select("tree", F.explode(leaves).alias("leaf"), *rest).select("tree", "leaf.own", "leaf.path", *rest)

    return layer(nodes, 0)


def merkle_manifest(docs: DataFrame, leaf: Column, group: str = "lang", id_column: str = "doc_id", fan_out: int = 2, keep: dict[str, Column] | None = None) -> DataFrame:
    """The digests and proof of every row.

    ``leaf`` is the digest of a row.  The leaves of a group ascend by id; ``fan_out``
    neighbours at a time become the digest of their digests, until one is left,
    the ``subroot``.  The subroots ascend by group (null first) and become the ``root`` likewise.

    Returns the id column, ``leaf``, ``subroot``, ``root``, ``proof`` and the columns of ``keep``.
    ``proof`` holds, from the leaf up, the digests that stand before and after a node in its run,
    so that ``folded(leaf, proof)`` is the root.

    A single row in a single group is the root itself and has an empty proof.
    Null ids come first; rows with the same id ascend by leaf, and repeated
    rows have a place each.  An empty table gives an empty result.
    """
    kept = keep or {}
    rows = cut_lineage(docs.select(F.col(group).cast("string").alias("of"), F.struct(
        F.col(id_column).alias("id"), leaf.alias("leaf"), *[value.alias(name) for name, value in kept.items()]).alias("own")))
    placed = cut_lineage(dense_index(rows, ["of", "own"], "at"))
    groups = placed.groupBy("of").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("total"))
    groups = cut_lineage(dense_index(groups, ["first"], "tree"))
    sizes = groups.agg(F.max("total"), F.count(F.lit(1))).first()
    nodes = placed.join(groups, placed["of"].eqNullSafe(groups["of"])).select(
        "tree", "total", (F.col("at") - F.col("first")).alias("place"), F.col("own.leaf").alias("digest"), "own"
    )
    empty = F.array().cast(_NO_SIBLINGS)

    def over_groups(subroots: DataFrame) -> DataFrame:
        leaves = subroots.select(
            F.lit(0).cast("long").alias("tree"), F.lit(sizes[1]).cast("long").alias("total"), F.col("tree").alias("place"), "digest",
            F.struct(F.col("tree").alias("of"), F.col("digest").alias("subroot")).alias("own"),
        )
        proofs = _proofs(leaves, sizes[1], fan_out, lambda top: top.select("tree", empty.alias("path"), F.col("digest").alias("root")))
        return cut_lineage(proofs.select(F.col("own.of").alias("tree"), "path", "own.subroot", "root"))

    return _proofs(nodes, sizes[0] or 0, fan_out, over_groups).select(
        F.col("own.id").alias(id_column), "own.leaf", "subroot", "root", F.col("path").alias("proof"), *[F.col("own").getField(name).alias(name) for name in kept]
    )


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of ``documents``, and what becomes of the root if a row's ``n_chars`` is changed.

    Rows whose id has a checksum divisible by 7 are tampered with: their root
    is recomputed from one character more, and so must not be the true one.
    """
    docs = read_documents(spark, folder)
    columns = {c: F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")}
    tampered = columns | {"n_chars": F.col("n_chars") + 1}
    chosen = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    found = merkle_manifest(
        docs, digest(*map(tagged, columns.values())), keep={"tampered": F.when(chosen, digest(*map(tagged, tampered.values())))}
    )
    siblings = F.flatten(F.transform("proof", lambda run: F.array(run["before"], run["after"])))
    return found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        folded(F.coalesce("tampered", "leaf"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
