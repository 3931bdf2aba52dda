"""Connected components of a bipartite graph of entities and shared links.

Entities (say customer ids) are connected when they share a link value (an
email, a phone). Each entity starts labelled with its own id. Every round gives
each link the smallest label among its entities, gives each entity the smallest
label among its links, and then replaces each label by the label of the entity
it names. Labels only decrease, and when a round changes nothing every entity
carries the smallest id of its component. Following labels doubles the distance
that a label covers per round, so even a long chain needs few rounds.

No pairs are ever formed inside a link group: a link shared by a third of all
entities costs one ``min`` aggregate (combined map-side) and a join that
adaptive execution splits when skewed, never a quadratic fan-out. Each
round's labels are checkpointed to the shared checkpoint folder, which keeps
the plan's lineage one round long and lets a lost executor recompute only
from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(
    entities: DataFrame,
    links: DataFrame,
    entity_col: str,
    link_col: str,
) -> DataFrame:
    """``(entity_col, component)`` for every entity of ``entities``, where
    ``component`` is the smallest entity id connected to it through ``links``
    (rows ``(entity_col, link_col)``)."""
    edges = links.select(F.col(entity_col).alias("_e"), F.col(link_col).alias("_l")).distinct()
    edges = edges.checkpoint(eager=True)
    labels = entities.select(F.col(entity_col).alias("_e"), F.col(entity_col).alias("component")).distinct()
    labels = labels.checkpoint(eager=True)
    while True:
        link_labels = edges.join(labels, "_e").groupBy("_l").agg(F.min("component").alias("_via"))
        offered = edges.join(link_labels, "_l").groupBy("_e").agg(F.min("_via").alias("_via"))
        lowered = labels.join(offered, "_e", "left").select(
            "_e", F.col("component").alias("_old"), F.least("component", "_via").alias("_new")
        )
        # The label before this round of the entity that the new label names.
        named = labels.select(F.col("_e").alias("_new"), F.col("component").alias("_further"))
        updated = lowered.join(named, "_new", "left").select(
            "_e",
            F.least("_new", "_further").alias("component"),
            (F.least("_new", "_further") < F.col("_old")).alias("_changed"),
        )
        updated = updated.checkpoint(eager=True)
        labels = updated.drop("_changed")
        if updated.where("_changed").isEmpty():
            return labels.select(F.col("_e").alias(entity_col), "component")
