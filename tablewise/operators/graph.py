"""Reachability between attendees through shared tables.

Attendees and tables form a bipartite graph: each registration with a table links its id to
that table. Both operators iterate joins and grouped minima until nothing changes, and cut the
lineage after every round with a reliable checkpoint in the session's checkpoint folder, so the
plan stays small and a lost executor recomputes at most one round.

Scale notes: per-round work is two shuffles of the edge list. A head table with a large share of
all registrations is a hot key of the edge list; the grouped minimum pre-combines it in every
task, and adaptive execution splits its partition in the join back to the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.functions.status import is_sick
from tablewise.session import checkpoint_root


def _edges(attendees: DataFrame) -> DataFrame:
    return attendees.where(F.col("table_i").isNotNull()).select("id", "table_i").distinct()


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_labels(attendees: DataFrame) -> DataFrame:
    """``id, label``: the least id reachable from each id through shared tables.

    Each round every table takes the least label of its ids and every id the least label of
    its tables; then each id also takes its label's own label (pointer jumping), which halves
    chains of labels, so the number of rounds grows with the logarithm of the longest path
    rather than with its length. Labels only decrease and always name an id of the same
    component; when no label changes, each table's ids share a label, so every component is
    labelled with its least id.
    """
    edges = _cut(_edges(attendees))
    labels = _cut(attendees.select("id").distinct().withColumn("label", F.col("id")))
    while True:
        table_min = (edges.join(labels, "id").groupBy("table_i")
                     .agg(F.min("label").alias("tlabel")))
        offered = (edges.join(table_min, "table_i").groupBy("id")
                   .agg(F.min("tlabel").alias("offer")))
        stepped = labels.join(offered, "id", "left").select(
            "id", F.col("label").alias("_old"),
            F.least("label", F.coalesce("offer", "label")).alias("label"))
        target = stepped.select(F.col("id").alias("label"), F.col("label").alias("_via"))
        updated = _cut(stepped.join(target, "label", "left").select(
            "id", F.least("label", F.coalesce("_via", "label")).alias("label"), "_old"))
        changed = updated.where(F.col("label") < F.col("_old")).limit(1).count()
        labels = updated.select("id", "label")
        if changed == 0:
            return labels


def exposure_components(attendees: DataFrame) -> DataFrame:
    """Per distinct id: its component (least id), the component's size in distinct ids and
    whether any registration in it is sick."""
    labels = connected_labels(attendees)
    sick_ids = attendees.groupBy("id").agg(F.max(is_sick("test").cast("int")).alias("_sick"))
    per_component = (labels.join(sick_ids, "id").groupBy("label")
                     .agg(F.count(F.lit(1)).alias("people"),
                          (F.max("_sick") == 1).alias("infected")))
    return (labels.join(per_component, "label")
            .select("id", F.col("label").alias("component_id"), "people", "infected"))


def exposure_hops(attendees: DataFrame) -> DataFrame:
    """Per id reachable from a sick id: the least number of table-sharing steps from any sick
    id (0 for the sick). A level-by-level breadth-first search from all sick ids at once.

    A table next to an id of level ``h - 1`` was first reached at level ``h - 1`` or ``h``, and
    an id at a table first reached at level ``h`` has level ``h - 1`` or ``h``. So each round
    only excludes the previous level's tables and ids: the work of a round is proportional to
    its frontier, and rows already reached are never rewritten. Each level is checkpointed.
    """
    edges = _cut(_edges(attendees))
    frontier = _cut(attendees.where(is_sick("test")).select("id").distinct())
    levels = [frontier.withColumn("hops", F.lit(0))]
    previous_tables = None
    hop = 0
    while frontier.limit(1).count() > 0:
        hop += 1
        tables = frontier.join(edges, "id").select("table_i").distinct()
        if previous_tables is not None:
            tables = tables.join(previous_tables, "table_i", "left_anti")
        tables = _cut(tables)
        frontier = _cut(tables.join(edges, "table_i").select("id").distinct()
                        .join(frontier, "id", "left_anti"))
        levels.append(frontier.withColumn("hops", F.lit(hop)))
        previous_tables = tables
    reached = levels[0]
    for level in levels[1:]:
        reached = reached.unionByName(level)
    return reached.select("id", F.col("hops").cast("int").alias("hops"))


def exposure_component_summary(attendees: DataFrame) -> DataFrame:
    """Per component of the shared-table graph: its least id, distinct people, distinct
    tables, sick registrations and whether it is infected, for ranking clusters."""
    labels = connected_labels(attendees)
    sick = is_sick("test")
    per_id = attendees.groupBy("id").agg(F.count(F.when(sick, F.lit(1))).alias("_sick"))
    people = (labels.join(per_id, "id").groupBy("label")
              .agg(F.count(F.lit(1)).alias("people"), F.sum("_sick").alias("sick_rows")))
    tables = (_edges(attendees).join(labels, "id").select("label", "table_i").distinct()
              .groupBy("label").agg(F.count(F.lit(1)).alias("tables")))
    return (people.join(tables, "label", "left")
            .select(F.col("label").alias("component_id"), "people",
                    F.coalesce("tables", F.lit(0)).cast("bigint").alias("tables"),
                    F.col("sick_rows").cast("bigint").alias("sick_rows"),
                    (F.col("sick_rows") > 0).alias("infected")))
