"""Connected components of registrations linked by a shared tax-id root or name.

Links are never materialised as pairs.  Each registration points at its keys
(``root:<8 digits>`` for a valid tax id, ``name:<upper-cased cleaned name>``),
forming a star around every key, and labels propagate along those edges:
each key takes the smallest label of its registrations, each registration
the smallest label of its keys.  Every round is two partial-aggregated
group-bys, so a key shared by a third of all registrations is still spread
over all tasks.  Rounds repeat until no label changes (a round count bounded
by the component diameter); each round's labels are checkpointed, which cuts
the lineage and lets a lost executor recompute from the last round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.functions.text import repair_mojibake, strip_text
from claimlake.operators.registry import cnpj_checks

def link_keys(current: DataFrame) -> DataFrame:
    """(registro_operadora, key) edges of the registration-key graph."""
    checked = cnpj_checks(current)
    cleaned = F.upper(strip_text(repair_mojibake(F.col("razao_social"))))
    roots = checked.where(F.col("cnpj_valid")).select(
        "registro_operadora", F.concat(F.lit("root:"), F.substring("cnpj_digits", 1, 8)).alias("key"))
    names = checked.where(cleaned.isNotNull() & (cleaned != "")).select(
        "registro_operadora", F.concat(F.lit("name:"), cleaned).alias("key"))
    return roots.unionByName(names).distinct()


def name_groups(current: DataFrame) -> DataFrame:
    """registro_operadora, group_id (smallest id of its component), group_size.

    Rounds continue until no label changes; labels only decrease, so this
    ends after at most as many rounds as the longest shortest path in a
    component."""
    nodes = current.select("registro_operadora").distinct()
    edges = link_keys(current).checkpoint()
    labels = nodes.select("registro_operadora", F.col("registro_operadora").alias("label"))
    while True:
        key_labels = (edges.join(labels, "registro_operadora")
                      .groupBy("key").agg(F.min("label").alias("key_label")))
        offered = (edges.join(key_labels, "key")
                   .groupBy("registro_operadora").agg(F.min("key_label").alias("offered")))
        updated = (labels.join(offered, "registro_operadora", "left")
                   .select("registro_operadora",
                           F.least("label", F.coalesce("offered", "label")).alias("label"),
                           (F.col("offered") < F.col("label")).alias("changed"))
                   .checkpoint())
        labels = updated.select("registro_operadora", "label")
        if updated.where(F.col("changed")).limit(1).count() == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select("registro_operadora",
                                              F.col("label").alias("group_id"), "group_size")
