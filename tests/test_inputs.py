"""Tests for declared input schemas and the handling of missing tables."""

import pytest

from license_atlas.errors import NoInputError, NotATableError
from license_atlas.queries.streams import stream_gold_fl
from license_atlas.schemas import INPUT_TABLES
from license_atlas.sources.inputs import Inputs
from license_atlas.sources.tables import publish
from tests.support import data_dir, collect_sorted_rows, table


@pytest.mark.parametrize("name", INPUT_TABLES)
def test_declared_schemas_match_parquet_files(spark, name):
    input_dir = data_dir("sf0.001")
    parquet_df = spark.read.parquet(f"{input_dir}/{name}.parquet")
    assert dict(Inputs(spark, input_dir)[name].dtypes) == dict(parquet_df.dtypes)


def test_missing_table_raises_unless_optional(spark, tmp_path):
    inputs = Inputs(spark, str(tmp_path))
    assert inputs.optional("geo_cache").count() == 0
    with pytest.raises(NoInputError):
        inputs["fl_licenses"]


def test_corrupt_optional_table_raises(spark, tmp_path):
    (tmp_path / "geo_cache.parquet").write_text("deliberately not Parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        Inputs(spark, str(tmp_path)).optional("geo_cache").count()


def test_stream_reads_published_table_unless_overwritten(spark, tmp_path):
    licenses = table(spark, "fl_licenses", {}, {})
    path = f"{tmp_path}/fl_licenses.parquet"
    publish(licenses, path)
    assert collect_sorted_rows(
        stream_gold_fl(spark, str(tmp_path)), "total_licenses"
    ) == [(2,)]
    publish(licenses, path)
    with pytest.raises(NotATableError):
        stream_gold_fl(spark, str(tmp_path))
