"""Connected components of a node-to-key incidence table.

Two nodes are linked when they share a key; a component is a maximal set of
nodes connected through links.  Rather than emitting all node pairs of a key
(quadratic in the key's size), every node keeps a parent pointer to the least
node it is known to be connected to, and each round

* hooks: a key takes the least parent among its nodes, and each node moves
  its parent to the least value offered by its keys;
* jumps: each node then adopts its parent's parent (pointer jumping), which
  halves path lengths and brings the number of rounds close to logarithmic.

The loop ends when no parent changes; every node then points at the least node
of its component.  Each round is a few aggregations and equi-joins with
map-side combining (adaptive execution splits a key or parent holding a large
share of the nodes), and its result is written as a table in the cluster's
shared work folder, so lineage stays one round long and a lost executor costs
one round, not a replay of the loop.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lodgekit.session import materialize, remove_own_folder, run_dir


def connected_components(
    incidence: DataFrame,
    node: str,
    key: str,
    label: str,
) -> DataFrame:
    """Return ``(node, component, component_size)`` for every node of ``incidence``.

    ``incidence`` holds one row per (node, key) pair and a ``label`` per node
    (the same on all of that node's rows); ``component`` is the least label in
    the node's component.  Nodes and keys must not be NULL.
    """
    spark = incidence.sparkSession
    work = run_dir(spark, "components")
    labels = materialize(
        incidence.groupBy(F.col(node).alias("__node")).agg(F.min(label).alias("__label")), f"{work}/labels"
    )
    edges = materialize(incidence.select(F.col(node).alias("__node"), F.col(key).alias("__key")).distinct(), f"{work}/edges")
    parent = labels.select("__node", F.col("__node").alias("__parent"))

    for round_no in count():
        # A node belongs to its own keys, so what its keys offer is never above
        # its parent; the old parent rides along to detect changes.
        linked = edges.join(parent, "__node")
        key_min = linked.groupBy("__key").agg(F.min("__parent").alias("__offer"))
        hooked = linked.join(key_min, "__key").groupBy("__node").agg(
            F.min("__parent").alias("__parent"), F.min("__offer").alias("__hooked")
        )
        grand = hooked.select(F.col("__node").alias("__to"), F.col("__hooked").alias("__grand"))
        jumped = hooked.join(grand, F.col("__hooked") == F.col("__to"), "left").select(
            "__node",
            F.least("__hooked", F.coalesce("__grand", "__hooked")).alias("__new"),
            "__parent",
        )
        # Changes are counted while the round is written, not in a second pass.
        changes = Observation(f"components-{work.rsplit('/', 1)[-1]}-{round_no}")
        round_rows = jumped.select("__node", F.col("__new").alias("__parent"), (F.col("__new") != F.col("__parent")).alias("__changed"))
        updated = materialize(
            round_rows.observe(changes, F.count_if("__changed").alias("changed")), f"{work}/round-{round_no:05d}"
        )
        parent = updated.select("__node", "__parent")
        if changes.get["changed"] == 0:
            break

    members = parent.join(labels, "__node")
    per_root = members.groupBy("__parent").agg(
        F.min("__label").alias("component"), F.count(F.lit(1)).alias("component_size")
    )
    result = materialize(
        members.join(per_root, "__parent").select(F.col("__node").alias(node), "component", "component_size"),
        f"{work}/result",
    )
    # The round tables were only stepping stones of this run.
    for scratch in ["labels", "edges", *[f"round-{i:05d}" for i in range(round_no + 1)]]:
        remove_own_folder(spark, f"{work}/{scratch}")
    return result
