"""Parent-child trees flattened to paths.

Two equivalent implementations are provided:

* ``hierarchy_paths`` - pointer doubling: every node keeps a pointer to an
  ancestor and the name path up to it; each round replaces the pointer by the
  ancestor's pointer, so a node ``d`` levels deep is resolved in about
  ``log2(d)`` join rounds instead of ``d``.  All work is distributed joins.
* ``hierarchy_paths_recursive`` - the same result from a recursive CTE, one
  join per level; kept as the readable definition and used in tests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitebook.session import ensure_checkpoint_dir


def hierarchy_paths(nodes: DataFrame, roots: Sequence[int], sep: str = " / ") -> DataFrame:
    """Every node below ``roots``, at any depth, with its root, depth, name path and ancestor chain.

    ``nodes`` has ``id``, ``parent_id`` and ``name``.  A node that is its own
    parent is never its own child; nodes in cycles, orphans and nodes under
    other self-parented nodes are not reached.  Roots are not in the result
    and their names are not in the paths; a NULL name on the way makes the
    path NULL.  ``chain`` lists the ids from the root's child down to the node.

    Returns ``id, root_id, depth, path, chain``.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    root_ids = [int(r) for r in roots]
    state = (nodes.where(F.col("parent_id").isNotNull() & (F.col("id") != F.col("parent_id")))
             .select("id", F.col("parent_id").alias("up"), F.col("name").alias("seg"),
                     F.lit(1).alias("len"), F.array("id").alias("chain")))
    state = state.checkpoint()
    while True:
        done = F.col("up").isin(root_ids)
        pending = state.where(~done)
        if pending.isEmpty():
            break
        a, b = pending.alias("a"), state.alias("b")
        jumped = a.join(b, F.col("a.up") == F.col("b.id")).select(
            F.col("a.id"), F.col("b.up"),
            F.concat(F.col("b.seg"), F.lit(sep), F.col("a.seg")).alias("seg"),
            (F.col("a.len") + F.col("b.len")).alias("len"),
            F.concat(F.col("b.chain"), F.col("a.chain")).alias("chain"),
        ).where(~F.array_contains("chain", F.col("up")))
        # A pointer back onto its own chain is a cycle, which no root reaches; dropping
        # it also ends the loop, since every other pointer gets to a root or an orphan.
        # Each round reads the previous one twice; the checkpoint keeps the
        # plan one round deep and survives lost executors.
        state = state.where(done).unionByName(jumped).checkpoint()
    return (state.where(F.col("up").isin(root_ids))
            .select("id", F.col("up").alias("root_id"), F.col("len").cast("int").alias("depth"),
                    F.col("seg").alias("path"), "chain"))


def hierarchy_paths_recursive(nodes: DataFrame, roots: Sequence[int], sep: str = " / ") -> DataFrame:
    """``hierarchy_paths`` written as a recursive CTE (one join per level)."""
    spark = nodes.sparkSession
    root_list = ", ".join(str(int(r)) for r in roots) or "NULL"
    query = f"""
    WITH RECURSIVE tree (id, root_id, depth, path, chain) AS (
      SELECT id, parent_id, 1, name, array(id)
      FROM {{nodes}}
      WHERE parent_id IN ({root_list}) AND id <> parent_id
      UNION ALL
      SELECT c.id, t.root_id, t.depth + 1, concat(t.path, {_sql_string(sep)}, c.name),
             concat(t.chain, array(c.id))
      FROM tree t JOIN {{nodes}} c ON c.parent_id = t.id AND c.id <> c.parent_id
      WHERE c.id <> t.root_id AND NOT array_contains(t.chain, c.id)
    )
    SELECT id, root_id, CAST(depth AS INT) AS depth, path, chain FROM tree
    """
    return spark.sql(query, nodes=nodes.select("id", "parent_id", "name"))


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def subtree_pairs(paths: DataFrame) -> DataFrame:
    """``(ancestor, id)`` for every node and each node on its chain, itself included."""
    return paths.select(F.explode("chain").alias("ancestor"), "id")
