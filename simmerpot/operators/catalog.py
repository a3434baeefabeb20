"""Page version history: initial versions come from the export, later ones from the update feed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnotnull,
    lag,
    lit,
    stack,
    struct,
    when,
)

from simmerpot.functions.dates import to_utc_date
from simmerpot.functions.difficulty import difficulty
from simmerpot.functions.durations import zero_if_null, wrapped_minutes
from simmerpot.functions.text import fingerprint
from simmerpot.operators.enrich import DURATION_FIELDS, with_times
from simmerpot.operators.ranking import latest_per_key
from simmerpot.operators.reports import average_from_totals, running_totals
from simmerpot.sources.json_lines import RECIPE_FIELDS

# Sort key for the versions of a page; greater means newer. Exported records have no fetch time,
# so they are older than any update.
VERSION_COLUMNS = ("fetched_at", "update_id", "recipe_id")

_CONTENT_FIELDS = sorted(set(RECIPE_FIELDS) - {"url"}, key=str.lower)
_LONG_TEXT_FIELDS = ("description", "image", "ingredients")
_VERSION_TYPES = {
    "url": "string",
    "fetched_at": "timestamp",
    "update_id": "bigint",
    "recipe_id": "bigint",
    "is_deleted": "boolean",
    **dict.fromkeys(("site", *_CONTENT_FIELDS), "string"),
}
VERSION_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _VERSION_TYPES.items()
)


def is_live() -> Column:
    """Return a predicate that is true unless the version is a tombstone (deletion marker)."""
    return ~col("is_deleted").eqNullSafe(True)


def filter_page_fetches(updates: DataFrame) -> DataFrame:
    """Keep updates that have the url and fetch time required for versioning."""
    return updates.filter((col("url") != "") & isnotnull("fetched_at"))


def filter_recipe_fetches(updates: DataFrame) -> DataFrame:
    """Keep updates that have a fetch time and are not deletions."""
    return updates.filter(is_live() & isnotnull("fetched_at"))


def exported_versions(recipes: DataFrame) -> DataFrame:
    """Convert exported records that have a url to `VERSION_SCHEMA`."""
    return _to_version_schema(recipes.filter(col("url") != ""))


def fetched_versions(updates: DataFrame) -> DataFrame:
    """Convert the updates selected by `filter_page_fetches` to `VERSION_SCHEMA`."""
    return _to_version_schema(filter_page_fetches(updates))


def newest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version per url, keeping tombstones so stale versions cannot reappear."""
    return latest_per_key(versions, ["url"], VERSION_COLUMNS)


def changes_by_page(recipes: DataFrame, updates: DataFrame) -> DataFrame:
    """Diff the latest version of each fetched url against its exported version."""
    pages = _get_latest_content(fetched_versions(updates), "new").join(
        _get_latest_content(exported_versions(recipes), "old"), "url", "left"
    )
    old, new = col("old"), col("new")
    field_diffs = (
        when(~old[field].eqNullSafe(new[field]), field.lower())
        for field in _CONTENT_FIELDS
    )
    changed_fields = when(old.isNull() | new.isNull(), "").otherwise(
        concat_ws(",", *field_diffs)
    )
    change_kind = (
        when(old.isNull(), when(new.isNull(), "absent").otherwise("added"))
        .when(new.isNull(), "removed")
        .when(changed_fields == "", "unchanged")
        .otherwise("changed")
    )
    with_totals = pages.withColumns(
        {f"{side}_total": _total_minutes(side) for side in ("old", "new")}
    )
    return with_totals.select(
        "url",
        change_kind.alias("change_kind"),
        changed_fields.alias("changed_fields"),
        difficulty("old_total").alias("old_difficulty"),
        difficulty("new_total").alias("new_difficulty"),
    )


def report_by_day(recipes: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the end-of-day difficulty report of live pages for each day with at least one fetch.

    Uses a running sum of deltas instead of daily catalog snapshots. A page's last version of each
    day is added to its difficulty level, and the version it replaces is subtracted from its own.
    """
    versions = with_times(
        exported_versions(recipes).union(fetched_versions(updates))
    ).select(
        "url",
        *VERSION_COLUMNS,
        to_utc_date("fetched_at").alias("report_date"),
        when(is_live(), col("total_cook_time")).alias("total"),
    )
    # Deduplicate to one row per url and day, regardless of how often the url was fetched.
    daily_latest = latest_per_key(versions, ["url", "report_date"], VERSION_COLUMNS)
    previous_total = lag("total").over(Window.partitionBy("url").orderBy("report_date"))
    deltas = daily_latest.withColumn("replaced", previous_total).select(
        "report_date",
        stack(lit(2), "total", lit(1), "replaced", lit(-1)).alias("minutes", "sign"),
    )
    daily_deltas = deltas.groupBy(
        "report_date", difficulty("minutes").alias("difficulty")
    ).agg(
        F.sum("sign").alias("recipe_count"),
        F.sum(col("sign") * col("minutes")).alias("minute_sum"),
    )
    return running_totals(daily_deltas, "report_date").select(
        "report_date",
        "difficulty",
        col("recipe_count").alias("page_count"),
        average_from_totals(),
    )


def _get_latest_content(versions: DataFrame, output_col: str) -> DataFrame:
    """Return each url's latest content as a struct (null if deleted), fingerprinting long text."""
    fields = (
        fingerprint(field).alias(field) if field in _LONG_TEXT_FIELDS else field
        for field in _CONTENT_FIELDS
    )
    projected = versions.select(
        "url", *VERSION_COLUMNS, when(is_live(), struct(*fields)).alias(output_col)
    )
    return newest_versions(projected).select("url", output_col)


def _total_minutes(struct_col: str) -> Column:
    cook, prep = (
        zero_if_null(wrapped_minutes(f"{struct_col}.{field}"))
        for field in DURATION_FIELDS
    )
    return when(isnotnull(struct_col), cook + prep)


def _to_version_schema(df: DataFrame) -> DataFrame:
    existing_columns = set(df.columns)
    return df.select(
        *(
            name if name in existing_columns else lit(None).cast(data_type).alias(name)
            for name, data_type in _VERSION_TYPES.items()
        )
    )
