"""The remote HR read: its range splitting and column binding (the read itself needs a database server)."""

import datetime as dt

import pytest

from tidemark.layouts import HR_STATUS
from tidemark.sources.remote import as_hr_status, jdbc_partition_options


def test_ranges_cover_the_whole_key_span():
    options = jdbc_partition_options(10, 1000, 16, "staff_no")
    assert options == {"partitionColumn": "staff_no", "lowerBound": "10", "upperBound": "1001", "numPartitions": "16"}


def test_small_spans_get_no_more_ranges_than_keys():
    assert jdbc_partition_options(5, 7, 16, "staff_no")["numPartitions"] == "3"


def test_an_empty_view_is_read_in_one_task():
    assert jdbc_partition_options(None, None, 16, "staff_no") == {}


def test_view_columns_bind_by_position_to_the_layout(spark):
    # Made-up rows under the column names an HR database might use.
    raw = spark.createDataFrame(
        [(7, "TRM", dt.date(2026, 3, 1), "made up", dt.datetime(2026, 3, 2))],
        "Matricula int, Situacao string, DtDesligamento date, Motivo string, Registro timestamp",
    )
    bound = as_hr_status(raw)
    assert bound.schema == HR_STATUS
    assert bound.first().staff_no == 7
    with pytest.raises(ValueError):
        as_hr_status(raw.drop("Motivo"))
