"""CSV and GeoJSON exports used to render maps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from license_atlas.errors import NotATableError
from license_atlas.schemas import POINT, schema_of
from license_atlas.sources.tables import Table


class CsvExport(Table):
    """A CSV table with a header. Whitespace, commas, quotes and line breaks are preserved.

    CSV does not distinguish nulls from empty strings, so both are read back as null.
    """

    file_format = "csv"
    options = {
        "header": "true",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "enforceSchema": "false",
        "mode": "FAILFAST",
        # Multiline CSV files are not splittable across tasks, so keep them small.
        "multiLine": "true",
        "maxRecordsPerFile": "1000000",
    }

    def read_input(self) -> DataFrame:
        """Read an export, resolving columns by header name rather than position.

        Missing `count_*` columns are omitted; any other missing column raises `NotATableError`.
        """
        paths = self.input_paths()
        header = self.spark.read.options(**self.options).csv(paths).columns
        missing_cols = [
            n
            for n in self.schema.names
            if n not in header and not n.startswith("count_")
        ]
        if missing_cols:
            raise NotATableError(
                f"the export at {self.path} lacks the columns {missing_cols}"
            )
        df = (
            self.spark.read.options(**self.options)
            .schema(schema_of(*header))
            .csv(paths)
        )
        return df.select(*[name for name in self.schema.names if name in header])


class _JsonLines(Table):
    file_format = "json"
    options = {"ignoreNullFields": "false", "mode": "FAILFAST"}


def publish_geojson(points_df: DataFrame, path: str) -> DataFrame:
    """Overwrite a map layer with newline-delimited GeoJSON and return the published points.

    Map viewers and tile builders read this format directly, and unlike a single FeatureCollection
    it can be written in parallel. All columns except the coordinates become feature properties.
    """
    geometry = F.struct(
        F.lit("Point").alias("type"), F.array("lon", "lat").alias("coordinates")
    )
    features_df = points_df.select(
        F.lit("Feature").alias("type"),
        geometry.alias("geometry"),
        F.struct(*points_df.drop(*POINT).columns).alias("properties"),
    )
    published_df = _JsonLines(points_df.sparkSession, path, features_df.schema).replace(
        features_df
    )
    return published_df.selectExpr(
        "properties.*",
        "geometry.coordinates[1] AS lat",
        "geometry.coordinates[0] AS lon",
    )
