"""Tables as writers leave them: folders of part files, missing columns, damaged content."""

import io
import os
import zipfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from feedstatus.plans import reports, runs, streams
from feedstatus.sources.routes import parse_routes
from feedstatus.sources.tables import stream_table
from tests.conftest import data


@pytest.fixture()
def folder_tables(spark, scratch_dir):
    root = os.path.join(scratch_dir, "tables")
    for name in ("vendor_lines", "item_actions", "catalog_items"):
        spark.read.parquet(f"{data('sf0.001')}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    spark.read.parquet(f"{data('sf0.001')}/vendor_lines.parquet").limit(5).coalesce(1).write.parquet(f"{root}/vendor_lines_old.parquet")
    return root


def test_streams_read_tables_stored_as_folders(spark, folder_tables):
    feed = spark.read.parquet(f"{folder_tables}/vendor_lines.parquet")
    assert streams.incremental_table_intake(spark, folder_tables).count() >= feed.count() > 0
    feed.limit(7).coalesce(1).write.mode("append").parquet(f"{folder_tables}/vendor_lines.parquet")
    more = streams.incremental_table_intake(spark, folder_tables)
    assert more.select("file_name", "row_pos").distinct().count() == feed.select("file_name", "row_pos").distinct().count()
    counts = streams.streaming_status_counts(spark, folder_tables).agg(F.sum("rows")).first()[0]
    assert counts == reports.change_report(spark, folder_tables).count()


def test_similar_file_names_are_not_streamed(spark, scratch_dir):
    source = f"{data('sf0.001')}/vendor_lines.parquet"
    for name in ("vendor_lines.parquet", "vendor_lines_old.parquet"):
        with open(source, "rb") as f, open(os.path.join(scratch_dir, name), "wb") as out:
            out.write(f.read())
    query = stream_table(spark, scratch_dir, "vendor_lines").writeStream.format("memory").queryName("only_feed").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("only_feed").count() == spark.read.parquet(source).count()


def test_missing_stored_column_fails_by_name(spark, folder_tables, scratch_dir):
    root = os.path.join(scratch_dir, "short")
    spark.read.parquet(f"{folder_tables}/vendor_lines.parquet").drop("sin").write.parquet(f"{root}/vendor_lines.parquet")
    for job in (reports.change_report, streams.incremental_table_intake):
        with pytest.raises(ValueError, match="sin"):
            job(spark, root)


def test_malformed_route_configuration_fails_by_id(spark):
    configs = spark.createDataFrame([(7, "stores", "{not json")], "config_id long, config_name string, body string")
    with pytest.raises(Exception, match="malformed: 7"):
        parse_routes(configs).collect()


def test_damaged_status_table_is_not_taken_for_absent(spark, scratch_dir):
    assert not runs._table_exists(spark, os.path.join(scratch_dir, "none"))
    os.makedirs(os.path.join(scratch_dir, "damaged", "_temporary"))
    with pytest.raises(AnalysisException):
        runs._table_exists(spark, os.path.join(scratch_dir, "damaged"), never_empty=True)
