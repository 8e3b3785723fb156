"""Read GeoJSON files as feature rows. ``files`` is a DataFrame of ``path`` and ``content``."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    explode,
    from_json,
    inline,
    is_variant_null,
    lit,
    posexplode,
    schema_of_variant,
    try_element_at,
    when,
)

from tilewright.functions.columns import evaluate_once
from tilewright.functions.shapes import parse_geometry, parse_json_object
from tilewright.runtime import get_parallelism

# Maps each column type to a regex matching the Spark variant types it accepts.
_JSON_TYPE_PATTERNS = {
    "boolean": "BOOLEAN",
    "bigint": "BIGINT",
    "double": "BIGINT|DECIMAL.*|DOUBLE",
    "string": "STRING",
}
_MAX_PROPERTIES = 1000


def _parse_feature_collection() -> Column:
    text = col("content").cast("string")
    return parse_json_object(text, "type: string, features: array<string>")


def _explode_features(files: DataFrame) -> DataFrame:
    features = evaluate_once(
        _parse_feature_collection(),
        lambda x: when(x.type == "FeatureCollection", x.features),
    )
    exploded = files.select(
        "path", posexplode(features).alias("feature_index", "feature")
    )
    fields = from_json("feature", "properties map<string, variant>, geometry string")
    # Repartition before parsing to avoid skew: one file may hold a large share of the features.
    repartitioned = exploded.repartition(
        get_parallelism(files.sparkSession), "path", "feature_index"
    )
    return repartitioned.select("path", "feature_index", inline(array(fields)))


def _matches_type(value: Column, column_type: str) -> Column:
    return schema_of_variant(value).rlike(f"^({_JSON_TYPE_PATTERNS[column_type]})$")


def infer_properties(files: DataFrame) -> dict[str, str]:
    """Infer the column type of each property whose non-null values all fit one scalar type."""
    values = _explode_features(files).select(
        explode("properties").alias("name", "value")
    )
    candidate_types = [
        when(bool_and(_matches_type(col("value"), dtype)), dtype)
        for dtype in _JSON_TYPE_PATTERNS
    ]
    inferred_types = (
        values.filter(~is_variant_null("value"))
        .groupBy("name")
        .agg(coalesce(*candidate_types).alias("kind"))
        .filter(col("kind").isNotNull())
        .limit(_MAX_PROPERTIES + 1)
        .collect()
    )
    if len(inferred_types) > _MAX_PROPERTIES:
        raise ValueError(
            f"over {_MAX_PROPERTIES} different properties; name the ones to read"
        )
    return dict(sorted(inferred_types))


def read_features(
    files: DataFrame, properties: Mapping[str, str] | None = None, degrees: bool = True
) -> DataFrame:
    """Return one row per feature: ``path``, ``feature_index``, properties and parsed ``geometry``.

    ``properties`` maps names to boolean, bigint, double or string, and is inferred if omitted.
    Values of a different type become null rather than being coerced. ``geometry`` is parsed by
    :func:`~tilewright.functions.shapes.parse_geometry`.
    """
    if properties is None:
        properties = infer_properties(files)

    def extract_property(name, column_type):
        value = try_element_at("properties", lit(name))
        return when(_matches_type(value, column_type), value.cast(column_type)).alias(
            name
        )

    return _explode_features(files).select(
        "path",
        "feature_index",
        *[
            extract_property(name, column_type)
            for name, column_type in properties.items()
        ],
        explode(array(parse_geometry("geometry", degrees))).alias("geometry"),
    )


def rejected_files(files: DataFrame) -> DataFrame:
    """Return the files that are not a complete FeatureCollection, each with a ``reason``."""

    def get_rejection_reason(collection):
        return when(collection.isNull(), "not one complete JSON object").when(
            ~collection.type.eqNullSafe("FeatureCollection"), "not a FeatureCollection"
        )

    checked = files.select(
        "path",
        evaluate_once(_parse_feature_collection(), get_rejection_reason).alias(
            "reason"
        ),
    )
    return checked.filter(col("reason").isNotNull())
