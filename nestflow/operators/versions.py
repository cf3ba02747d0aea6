"""Version history of agglomeration documents.

Each id is extracted many times. Its versions are ordered by ``extracted_at`` and then
``record_id``, so late-arriving documents are still ordered by extraction time. Documents with a
null id are not part of any version history.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestflow.functions.times import epoch_micros
from nestflow.operators.nested import serving_rows
from nestflow.operators.ordering import max_row_per_key, with_lag

VERSION_ORDER = ("extracted_at", "record_id")


def member_ids() -> Column:
    """Return a document's distinct non-null municipality ids, treating a null array as empty."""
    return F.array_distinct(F.array_compact(F.coalesce("municipios.id", F.array())))


def get_latest_documents(documents: DataFrame) -> DataFrame:
    """Return the latest document for each non-null id."""
    return max_row_per_key(
        documents.filter(F.col("id").isNotNull()), ["id"], VERSION_ORDER
    )


def get_latest_municipio_attributes(documents: DataFrame) -> DataFrame:
    """Return each municipality's latest ``nome`` and ``uf_id`` across all documents."""
    members_df = serving_rows(
        documents, keep=VERSION_ORDER, position="member_no"
    ).select(
        F.col("municipio_id").cast("long"),
        F.col("municipio_nome").alias("nome"),
        F.col("uf_id").cast("long"),
        *VERSION_ORDER,
        "member_no",
    )
    order_by = [*VERSION_ORDER, "member_no"]
    valid_df = members_df.filter(F.col("municipio_id").isNotNull())
    return max_row_per_key(valid_df, ["municipio_id"], order_by).drop(*order_by)


def _with_previous_members(documents: DataFrame) -> DataFrame:
    """Pair each version's members (``now``) with the previous version's (``before``, null if none)."""
    versions_df = documents.filter(F.col("id").isNotNull()).select(
        F.col("id").alias("aglomeracao_id"), *VERSION_ORDER, member_ids().alias("now")
    )
    return with_lag(versions_df, ["aglomeracao_id"], VERSION_ORDER, "now", "before")


def _explode_membership_changes(versions_df: DataFrame) -> DataFrame:
    def diff_members(left_col: str, right_col: str, change_type: str) -> Column:
        return F.transform(
            F.array_except(left_col, right_col),
            lambda member_id: F.struct(
                member_id.alias("municipio_id"), F.lit(change_type).alias("movement")
            ),
        )

    changes = F.concat(
        diff_members("now", "before", "joined"), diff_members("before", "now", "left")
    )
    return versions_df.select("*", F.inline(changes)).select(
        "record_id", "municipio_id", "aglomeracao_id", "extracted_at", "movement"
    )


def detect_membership_changes(documents: DataFrame) -> DataFrame:
    """Return one row per municipality that 'joined' or 'left' between consecutive versions."""
    return _explode_membership_changes(_with_previous_members(documents))


def build_membership_periods(documents: DataFrame) -> DataFrame:
    """Build one SCD Type 2 row per continuous membership of a municipality in an agglomeration.

    ``valid_from`` is the time of the first extraction that lists the municipality. ``valid_to`` is
    the time of the first that no longer does, or null if the membership is current.
    """
    versions_df = _with_previous_members(documents).withColumn(
        "before", F.coalesce("before", F.array())
    )
    # 'joined' and 'left' events alternate, so a lag in reverse order gives each period's end.
    reverse_order = {
        "time_reversed": -epoch_micros(F.col("extracted_at")),
        "record_reversed": F.bitwise_not("record_id"),
    }
    changes_df = _explode_membership_changes(versions_df).withColumns(reverse_order)
    keys = ["aglomeracao_id", "municipio_id"]
    return (
        with_lag(changes_df, keys, list(reverse_order), "extracted_at", "valid_to")
        .filter(F.col("movement") == "joined")
        .select(
            *keys, "record_id", F.col("extracted_at").alias("valid_from"), "valid_to"
        )
    )
