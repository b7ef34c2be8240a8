"""Folder paths by parent-pointer doubling.

Every folder starts with a pointer to its parent and the one-name path below
it.  Each round replaces the pointer of every unresolved folder with its
target's pointer and prepends the target's path, so the distance covered
doubles per round: a hierarchy of depth d resolves in about log2(d) rounds,
each one distributed join.  A pointer to a missing folder breaks the chain,
and a chain that ends in a broken one is broken too.  Folders still
unresolved when a round resolves nothing more lie on or below a cycle.
Each round's state is checkpointed so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.session import checkpoint_root

PATH_SEPARATOR = " / "


def folder_paths(folders: DataFrame, max_rounds: int = 64) -> DataFrame:
    """One row per folder: status, depth, root_folder_id and path."""
    checkpoint_root(folders.sparkSession)
    f = folders.select("folder_id", "name", "parent_folder_id")
    ids = f.select(F.col("folder_id").alias("parent_folder_id"), F.lit(True).alias("_exists"))
    state = (
        f.join(ids, "parent_folder_id", "left")
        .select(
            "folder_id",
            F.col("parent_folder_id").alias("anc"),
            F.when(F.col("parent_folder_id").isNull(), 0).otherwise(1).alias("hops"),
            F.array("name").alias("below"),
            F.when(F.col("parent_folder_id").isNull(), F.lit("ok"))
            .when(F.col("_exists").isNull(), F.lit("broken")).alias("status"),
            F.when(F.col("parent_folder_id").isNull(), F.col("folder_id")).alias("root"),
        )
        .checkpoint(eager=True)
    )
    pending = state.where(F.col("status").isNull()).count()
    for _ in range(max_rounds):
        if pending == 0:
            break
        t = state.select(
            F.col("folder_id").alias("anc"), F.col("anc").alias("t_anc"), F.col("hops").alias("t_hops"),
            F.col("below").alias("t_below"), F.col("status").alias("t_status"), F.col("root").alias("t_root"),
        )
        open_rows = state.where(F.col("status").isNull()).join(t, "anc", "left")
        stepped = open_rows.select(
            "folder_id",
            F.col("t_anc").alias("anc"),
            (F.col("hops") + F.col("t_hops")).alias("hops"),
            F.concat("t_below", "below").alias("below"),
            F.col("t_status").alias("status"),
            F.col("t_root").alias("root"),
        )
        state = state.where(F.col("status").isNotNull()).unionByName(stepped).checkpoint(eager=True)
        still = state.where(F.col("status").isNull()).count()
        if still == pending:
            break
        pending = still
    ok = F.col("status") == "ok"
    return state.select(
        "folder_id",
        F.coalesce(F.col("status"), F.lit("broken")).alias("status"),
        F.when(ok, F.col("hops")).cast("int").alias("depth"),
        F.when(ok, F.col("root")).alias("root_folder_id"),
        F.when(ok, F.array_join("below", PATH_SEPARATOR)).alias("path"),
    )
