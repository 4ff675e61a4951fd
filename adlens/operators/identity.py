"""Identity resolution: device ids seen together in one event belong to one user.

Each event with any device id lists its ids (all-ids scheme).  The event's
first id is linked to each of its ids, and the connected components of those
links are the resolved users, keyed by their smallest id string.  Shared
placeholder ids (an all-zero MAC, say) join many devices into one giant
component; it is still found exactly, and every per-component result is an
aggregate, so the giant component never lands whole in one task except
where a result row itself must list all its members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.ids import all_user_ids, has_device_id
from adlens.operators.chunks import sorted_chunks
from adlens.operators.graph import string_components


def event_ids(log: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns and ``ids`` for every event with at least one non-empty id."""
    keep = keep if keep is not None else ["sessionid"]
    return log.where(has_device_id()).select(*keep, all_user_ids().alias("ids"))


def identity_vertices(log: DataFrame) -> DataFrame:
    """Every id occurrence: ``sessionid, pos, id, is_first``."""
    return (
        event_ids(log)
        .select("sessionid", F.posexplode("ids").alias("pos", "id"))
        .withColumn("is_first", F.col("pos") == 0)
    )


def identity_edges(log: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)``: each event's first id to each of its ids (itself included)."""
    return (
        event_ids(log, keep=[])
        .select(F.col("ids")[0].alias("src"), F.explode("ids").alias("dst"))
        .distinct()
    )


def resolve_identities(log: DataFrame, numbered: bool = False) -> DataFrame:
    """``(id, component)`` for every distinct id: the component's smallest id, or with ``numbered`` a number for it."""
    return string_components(identity_edges(log), numbered=numbered)


def attach_component(occurrences: DataFrame, components: DataFrame) -> DataFrame:
    """Inner join of id occurrences with their component; repeated occurrences all survive."""
    return occurrences.join(components, "id").select(*occurrences.columns, "component")


def component_members(components: DataFrame) -> DataFrame:
    """``user_key, members, size``: the sorted distinct ids of each component."""
    chunks = sorted_chunks(components.select(F.col("component").alias("user_key"), "id"), "user_key", "id").select(
        "user_key", F.struct("chunk", F.col("entries.id").alias("ids")).alias("part")
    )
    members = F.flatten(F.array_sort(F.collect_list("part"))["ids"])
    return chunks.groupBy("user_key").agg(
        members.alias("members"), F.sum(F.size("part.ids")).cast("bigint").alias("size")
    )


def component_sizes(components: DataFrame) -> DataFrame:
    """How many components have each size, and how many ids they hold together."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return (
        sizes.groupBy("size")
        .agg(F.count(F.lit(1)).alias("components"))
        .select("size", "components", (F.col("size") * F.col("components")).alias("ids"))
    )
