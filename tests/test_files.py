"""Loading sources from CSV and JSON files: quoting, null tokens, field counts, bad values.

The file contents below are made up for the test.
"""

from __future__ import annotations

import json
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException

from jobmart import jobs
from jobmart.schemas import SOURCE_NAMES, SOURCES
from jobmart.sources import loads
from jobmart.sources.raw import read_source
from tests.compare import assert_same_rows
from tests.conftest import data_dir

BENEFITS_CSV = (
    "posting,flag,label\n"  # header names differ from the schema: bound by position
    "1,true,Dental\n"
    '2,1.0,"Vision, eye"\n'
    '3,yes,"A ""quoted"" plan"\n'
    '4,0,"two\nlines"\n'
    "5,maybe,Dental\n"
    "6,NULL,Dental\n"
    "7,n/a,Dental\n"
    " 8 , true ,  Dental  \n"
    "9,true\n"
    "10,true,Dental,extra\n"
    "11,,Null\n"
)


@pytest.fixture(scope="module")
def landing(scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "benefits.csv"), "w") as f:
        f.write(BENEFITS_CSV)
    companies = [
        {"company_id": 1, "name": " Acme ", "company_size": "3.0", "country": "NULL"},
        {"company_id": "2", "name": "Beta", "company_size": "x", "extra": 1},
        {"company_id": "3", "company_size": None},
    ]
    with open(os.path.join(folder, "companies.json"), "w") as f:
        json.dump(companies, f)
    os.makedirs(os.path.join(folder, "company_industries.json"), exist_ok=True)
    with open(os.path.join(folder, "company_industries.json", "part-0.json"), "w") as f:
        f.write('[{"company_id": "1", "industry": "Retail"}, {"company_id": "2", ')
    return folder


def test_csv_fields_bind_by_position_and_keep_quoted_text(spark, landing):
    raw = read_source(spark, landing, "benefits", fmt="files")
    loaded = {r.job_id: r for r in loads.load_tolerant(raw, "benefits").collect()}
    assert loaded["2"].type == "Vision, eye" and loaded["2"].inferred is True
    assert loaded["3"].type == 'A "quoted" plan' and loaded["3"].inferred is True
    assert loaded["4"].type == "two\nlines" and loaded["4"].inferred is False
    assert loaded["6"].inferred is None
    assert loaded["8"].inferred is True and loaded["8"].type == "Dental"
    assert loaded["11"].inferred is None and loaded["11"].type == "Null"
    assert sorted(loaded) == ["1", "11", "2", "3", "4", "6", "8"]


def test_csv_rejects_bad_values_and_wrong_field_counts(spark, landing):
    raw = read_source(spark, landing, "benefits", fmt="files")
    rejected = loads.rejected_rows(loads.parse(raw, SOURCES["benefits"]), SOURCES["benefits"])
    got = sorted((r.record_id, r.bad_column, r.bad_value) for r in rejected.collect())
    assert got == [
        ("10", "_corrupt_record", "10,true,Dental,extra"),
        ("5", "inferred", "maybe"),
        ("7", "inferred", "n/a"),
        ("9", "_corrupt_record", "9,true"),
    ]
    report = loads.load_accounting(raw, "benefits").collect()[0]
    assert (report.rows_parsed, report.rows_loaded, report.rows_rejected) == (11, 7, 4)


def test_strict_csv_load_fails_on_a_malformed_record(spark, landing):
    raw = read_source(spark, landing, "benefits", fmt="files", strict=True)
    with pytest.raises((PySparkException, CapturedException, Exception)):
        raw.collect()


def test_json_keys_bind_by_name_and_text_is_kept(spark, landing):
    raw = read_source(spark, landing, "companies", fmt="files")
    parsed = loads.parse(raw, SOURCES["companies"])
    loaded = {r.company_id: r for r in loads.loaded_rows(parsed, SOURCES["companies"]).collect()}
    assert sorted(loaded) == ["1", "3"]
    assert loaded["1"].name == " Acme " and loaded["1"].company_size == 3
    assert loaded["1"].country == "NULL"
    assert loaded["3"].name is None and loaded["3"].company_size is None
    rejected = loads.rejected_rows(parsed, SOURCES["companies"]).collect()
    assert [(r.record_id, r.bad_column, r.bad_value) for r in rejected] == [("2", "company_size", "x")]


def test_json_file_with_a_syntax_error_is_one_reject(spark, landing):
    raw = read_source(spark, landing, "company_industries", fmt="files")
    report = loads.load_accounting(raw, "company_industries").collect()[0]
    assert (report.rows_parsed, report.rows_loaded, report.rows_rejected) == (1, 0, 1)


@pytest.fixture(scope="module")
def files_copy(spark, scratch):
    """The small source tables written out as CSV and JSON files."""
    src = data_dir("sf0.001")
    folder = os.path.join(scratch, "files-sf0.001")
    for name in SOURCE_NAMES:
        source = SOURCES[name]
        df = spark.read.parquet(f"{src}/{name}.parquet")
        if source.fmt == "csv":
            df.coalesce(1).write.mode("overwrite").option("header", True).option(
                "quote", '"'
            ).option("escape", '"').option("nullValue", "").option("emptyValue", '""').csv(
                f"{folder}/{name}.csv"
            )
        else:
            rows = [r.asDict() for r in df.collect()]
            os.makedirs(f"{folder}/{name}.json", exist_ok=True)
            with open(f"{folder}/{name}.json/part-0.json", "w") as f:
                json.dump(rows, f)
    return folder


@pytest.mark.parametrize("name", SOURCE_NAMES)
def test_file_load_equals_table_load(spark, files_copy, name):
    from_files = loads.load_tolerant(read_source(spark, files_copy, name, fmt="files"), name)
    from_table = jobs.layers(spark, data_dir("sf0.001")).bronze(name)
    assert_same_rows(
        [tuple(r) for r in from_files.collect()], [tuple(r) for r in from_table.collect()], name
    )


def test_source_manifest_lists_single_files_and_part_folders(spark, scratch):
    folder = os.path.join(scratch, "manifest-landing")
    os.makedirs(os.path.join(folder, "job_skills.parquet"), exist_ok=True)
    files = {
        "benefits.csv": "job_id,inferred,type\n1,true,Dental\n",
        "job_skills.parquet/part-0.parquet": "x" * 10,
        "job_skills.parquet/part-1.parquet": "y" * 20,
        "job_skills.parquet/_SUCCESS": "",
        "notes.txt": "not a source",
    }
    for rel, body in files.items():
        with open(os.path.join(folder, rel), "w") as f:
            f.write(body)
    got = {
        (r["table_name"], os.path.relpath(r["path"].removeprefix("file:"), folder), r["size_bytes"])
        for r in jobs.list_source_files(spark, folder).collect()
    }
    assert got == {
        ("benefits", "benefits.csv", len(files["benefits.csv"])),
        ("job_skills", "job_skills.parquet/part-0.parquet", 10),
        ("job_skills", "job_skills.parquet/part-1.parquet", 20),
    }


def test_source_manifest_of_an_empty_landing_area_is_empty(spark, scratch):
    folder = os.path.join(scratch, "empty-landing")
    os.makedirs(folder, exist_ok=True)
    manifest = jobs.list_source_files(spark, folder)
    assert manifest.columns == ["table_name", "path", "size_bytes", "modified"]
    assert manifest.count() == 0
