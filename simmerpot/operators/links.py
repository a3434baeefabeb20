"""Link refetched and reposted recipes by their shared page and image URLs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    nullif,
    when,
)

from simmerpot.functions.text import fingerprint
from simmerpot.operators.components import connected_components
from simmerpot.operators.skew import salted_join
from simmerpot.sources.scratch import Workspace, materialize


def link_groups(recipes: DataFrame, max_urls_per_image: int = 20) -> DataFrame:
    """Label each recipe with its connected component's `group_id` (minimum ID) and `group_size`.

    Records are linked if they share a URL or an image. An image that appears under more than
    `max_urls_per_image` URLs is treated as a placeholder and creates no links.

    Records are grouped into pages first, so the graph only has edges between different pages.
    """
    with Workspace(recipes.sparkSession, "links") as workspace:
        records = workspace.store(_with_page_ids(workspace, recipes))
        edges = workspace.store(
            _build_page_edges(workspace, records, max_urls_per_image)
        )
        components = connected_components(edges, workspace)

        pages = records.groupBy("page_id").agg(count("*").alias("records"))
        joined = pages.join(
            components.withColumnRenamed("node", "page_id"), "page_id", "left"
        )
        # Most pages form a single-record group and need no further processing.
        linked = joined.filter(isnotnull("component") | (col("records") > 1))
        linked = workspace.store(
            linked.withColumn("component", coalesce("component", "page_id"))
        )
        groups = linked.groupBy("component").agg(
            F.min("page_id").alias("group_id"),
            F.sum("records").alias("group_size"),
            count("*").alias("pages"),
        )
        page_groups = salted_join(
            linked, groups, ["component"], "page_id", counted_in="pages"
        )
        labelled = salted_join(
            records,
            workspace.store(page_groups),
            ["page_id"],
            "recipe_id",
            "left",
            counted_in="records",
        ).select(
            "recipe_id",
            coalesce("group_id", "recipe_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
        return materialize(labelled, "groups")


def _with_page_ids(workspace: Workspace, recipes: DataFrame) -> DataFrame:
    """Assign each record a `page_id`: the minimum ID for its URL, or its own if it has no URL."""
    url, image = (fingerprint(nullif(col(name), lit(""))) for name in ("url", "image"))
    # Give each record without a URL a unique join key to avoid skew on nulls.
    null_salt = when(url.isNull(), col("recipe_id")).alias("alone")
    records = recipes.select(
        "recipe_id", url.alias("url"), null_salt, image.alias("image")
    )
    join_keys = ["url", "alone"]
    duplicates = workspace.store(
        records.groupBy(*join_keys)
        .agg(F.min("recipe_id").alias("first_id"), count("*").alias("records"))
        .filter(col("records") > 1)
    )
    return salted_join(
        records, duplicates, join_keys, "recipe_id", "left", counted_in="records"
    ).select(
        "recipe_id",
        coalesce("first_id", "recipe_id").alias("page_id"),
        isnotnull("url").alias("has_url"),
        "image",
    )


def _build_page_edges(
    workspace: Workspace, records: DataFrame, max_urls_per_image: int
) -> DataFrame:
    """Build edges linking the pages that share an image to the lowest `page_id` among them."""
    page_images = (
        records.filter(isnotnull("image"))
        .select("image", "page_id", "has_url")
        .distinct()
    )
    shared_images = page_images.groupBy("image").agg(
        F.min("page_id").alias("first_page"),
        count("*").alias("pages"),
        count_if("has_url").alias("urls"),
    )
    shared_images = workspace.store(shared_images.filter(col("pages") > 1))
    return (
        salted_join(
            page_images, shared_images, ["image"], "page_id", counted_in="pages"
        )
        .filter(
            (col("urls") <= max_urls_per_image) & (col("page_id") != col("first_page"))
        )
        .select(col("first_page").alias("a"), col("page_id").alias("b"))
    )
