"""Match state names in the data to map regions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    explode,
    from_json,
    levenshtein,
    lit,
    lower,
    schema_of_variant,
    sort_array,
    struct,
    transform,
    when,
)

from rationlens.functions.columns import ColumnOrName
from rationlens.operators.panel import with_trimmed
from rationlens.sources.tables import collect_bounded

# GeoJSON feature property that holds the region name.
NAME_PROPERTY = "NAME_1"

# Maps official Indian state names to the older or shorter names used in common boundary files.
DEFAULT_ALIASES = {
    "Andaman and Nicobar Islands": "Andaman and Nicobar",
    "Jammu & Kashmir": "Jammu and Kashmir",
    "NCT of Delhi": "Delhi",
    "Uttarakhand": "Uttaranchal",
    "Odisha": "Orissa",
}

MAX_REGIONS = 20_000

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_valid_json(text: ColumnOrName) -> Column:
    # Spark returns partial results for malformed JSON. The trailing sentinel field is only parsed if the input is valid.
    wrapped = concat(lit('{"documents": ['), text, lit('], "whole": true}'))
    parsed = array(
        from_json(wrapped, "documents array<string>, whole boolean", _STRICT_JSON)
    )
    return coalesce(
        exists(
            parsed, lambda result: result.whole & (array_size(result.documents) == 1)
        ),
        lit(False),
    )


def extract_feature_names(geojson: ColumnOrName) -> Column:
    """Return the sorted, distinct feature names in a valid GeoJSON document, ignoring non-string values."""
    features = from_json(geojson, "features array<string>").features
    schema = f"properties struct<{NAME_PROPERTY}: variant>"
    names = transform(
        features, lambda feature: from_json(feature, schema).properties[NAME_PROPERTY]
    )
    string_names = transform(
        names,
        lambda name: when(schema_of_variant(name) == "STRING", name.cast("string")),
    )
    return sort_array(array_distinct(array_compact(coalesce(string_names, array()))))


def get_region_names(shapes: DataFrame) -> DataFrame:
    """Return the distinct GeoJSON feature names as ``region_name``, skipping documents that are not valid JSON."""
    valid_shapes = shapes.where(is_valid_json("geojson"))
    return valid_shapes.select(
        explode(extract_feature_names("geojson")).alias("region_name")
    ).distinct()


def with_map_name(states: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add ``mapped_name``: the state's alias, falling back to its own name. Aliases are not resolved recursively."""
    joined = states.join(
        aliases.withColumnRenamed("spelling", "state"), "state", "left"
    )
    return joined.withColumn("mapped_name", coalesce("map_name", "state")).drop(
        "map_name"
    )


def compute_region_risk(
    states: DataFrame, aliases: DataFrame, regions: DataFrame
) -> DataFrame:
    """Compute each region's mean score from the ``records`` and ``risk`` totals of the state names mapped to it."""
    mapped_states = with_map_name(states, aliases).withColumnRenamed(
        "mapped_name", "region_name"
    )
    return (
        mapped_states.join(regions, "region_name", "left_semi")
        .groupBy("region_name")
        .agg(
            F.sum("records").alias("records"),
            (F.sum("risk") / F.sum("records")).alias("avg_risk"),
        )
    )


def find_unmapped_states(
    reports: DataFrame, aliases: DataFrame, regions: DataFrame
) -> DataFrame:
    """Return the trimmed state names whose ``mapped_name`` matches no region, with their report counts."""
    raw_counts = reports.where("state IS NOT NULL").groupBy("state").count()
    states = (
        with_trimmed(raw_counts, "state")
        .groupBy("state")
        .agg(F.sum("count").alias("records"))
    )
    unmatched = with_map_name(states, aliases).join(
        regions, col("mapped_name") == col("region_name"), "left_anti"
    )
    return unmatched.select("state", "mapped_name", "records")


def with_nearest_region(states: DataFrame, regions: DataFrame) -> DataFrame:
    """Add the ``nearest_region`` for each ``mapped_name`` and its case-insensitive Levenshtein distance, ``edits``.

    The region list is small, so it is inlined as an array literal to avoid a cross join.
    """
    region_names = [
        row.region_name for row in collect_bounded(regions, MAX_REGIONS, "region names")
    ]
    candidates = transform(
        lit(region_names).cast("array<string>"),
        lambda name: struct(
            levenshtein(lower("mapped_name"), lower(name)).alias("edits"),
            name.alias("nearest_region"),
        ),
    )
    best_matches = states.withColumn("_best", array_min(candidates))
    return best_matches.select(*states.columns, "_best.nearest_region", "_best.edits")
