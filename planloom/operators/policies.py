"""Edit permissions for people and disciplines.

These are data filters, not a security boundary: they answer "which rows may
this person change" for whole tables of edits at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ADMIN = "admin"
SELF_EDITABLE = ("full_name", "email", "password_hash")


def permitted_updates(edits: DataFrame, lecturers: DataFrame) -> DataFrame:
    """Screen edits (edit_kind, editor_id, target_table, target_id, fields).

    Admin editors may change anything; other editors only the name, e-mail
    and password of their own lecturer row. Unknown editors may change nothing.
    """
    editors = (lecturers.dropDuplicates(["id"])
               .select(F.col("id").alias("editor_id"),
                       F.coalesce(F.col("role") == F.lit(ADMIN), F.lit(False)).alias("__admin"),
                       F.lit(True).alias("__exists")))
    j = edits.join(editors, "editor_id", "left")
    allowed = F.array(*[F.lit(f) for f in SELF_EDITABLE])
    own_fields = F.size(F.array_except(F.col("fields"), allowed)) == 0
    own = ((F.col("target_table") == "lecturers") & (F.col("target_id") == F.col("editor_id"))
           & own_fields & F.col("__exists").isNotNull())
    permitted = F.coalesce(F.col("__admin"), F.lit(False)) | F.coalesce(own, F.lit(False))
    return j.select("edit_kind", "editor_id", "target_table", "target_id", permitted.alias("permitted"))
