"""Change data capture between two snapshots of a table with a unique key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark.functions.logic import first_matching_label


def find_changes(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return one row per key that was inserted, updated or deleted.

    ``changed_columns`` lists an update's differing columns alphabetically, using null-safe
    comparison. The ``old`` and ``new`` columns hold each snapshot's full row, or null.
    """
    before_df = old_df.select(key, F.struct("*").alias("old"))
    after_df = new_df.select(key, F.struct(*old_df.columns).alias("new"))
    changed_columns = F.concat_ws(
        ",",
        *(
            F.when(~F.col("old")[name].eqNullSafe(F.col("new")[name]), name)
            for name in sorted(old_df.columns)
        ),
    )
    change_kind = first_matching_label(
        {
            "inserted": F.col("old").isNull(),
            "deleted": F.col("new").isNull(),
            "updated": F.col("old") != F.col("new"),
        }
    )
    return (
        before_df.join(after_df, key, "full")
        .withColumn("change_kind", change_kind)
        .filter(F.col("change_kind").isNotNull())
        .withColumn(
            "changed_columns",
            F.when(F.col("change_kind") == "updated", changed_columns),
        )
    )


def apply_changes(old_df: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Apply the output of ``find_changes`` to the old snapshot and return the new one."""
    unchanged_df = old_df.join(changes.select(key), key, "left_anti")
    return unchanged_df.unionByName(
        changes.filter(F.col("change_kind") != "deleted").select("new.*")
    )
