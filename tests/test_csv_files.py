"""Round-trip tests for CSV export and import."""

import csv
from datetime import date

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.edge_tables import EDGE_CASE_STRINGS
from tests.support import collect_multiset, create_df, merchant
from tillwatch.schemas import MERCHANTS, STRING, columns
from tillwatch.sources.csv_files import export_csv, read_csv
from tillwatch.sources.dataset import Dataset

PAIR_SCHEMA = columns(left=STRING, right=STRING)
FIELD_STRATEGY = st.none() | st.text(
    " \t\r\n\"',\\#\x00\ufeff aé\U0001f600", max_size=6
)


def read_csv_lines(directory):
    lines_per_file = []
    for path in sorted(directory.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            lines_per_file.append(list(csv.reader(file)))
    return lines_per_file


@settings(max_examples=10, deadline=None, derandomize=True)
@given(rows=st.lists(st.tuples(FIELD_STRATEGY, FIELD_STRATEGY), min_size=60))
@example(rows=[(text, text) for text in EDGE_CASE_STRINGS] + [("left", "right")])
def test_arbitrary_text_round_trips_through_spark_and_stdlib_readers(
    spark, tmp_path_factory, rows
):
    export_dir = tmp_path_factory.mktemp("csv") / "export"
    export_csv(create_df(spark, PAIR_SCHEMA, rows), export_dir)
    expected_df = create_df(
        spark, PAIR_SCHEMA, [(left or None, right or None) for left, right in rows]
    )
    assert collect_multiset(
        read_csv(spark, export_dir, PAIR_SCHEMA)
    ) == collect_multiset(expected_df)
    lines = [
        line for file_lines in read_csv_lines(export_dir) for line in file_lines[1:]
    ]
    assert sorted(lines) == sorted([left or "", right or ""] for left, right in rows)


def test_typed_columns_round_trip(spark, edge_dir, tmp_path):
    dataset = Dataset(spark, edge_dir)
    tables = {"merchants": dataset.merchants, "events": dataset.events}
    for name, df in tables.items():
        export_csv(df, tmp_path / name)
        assert collect_multiset(
            read_csv(spark, tmp_path / name, df.schema).fillna("")
        ) == collect_multiset(df)


def test_every_file_has_header_and_iso_dates(spark, tmp_path):
    merchants_df = create_df(
        spark, MERCHANTS, [merchant("A", signup=date(2024, 2, 9))] * 3
    ).coalesce(1)
    export_csv(merchants_df, tmp_path / "export", rows_per_file=2)
    line = ["A", "Books", "2024-02-09", "20.00", "7.0", "0.0625"]
    assert read_csv_lines(tmp_path / "export") == [
        [MERCHANTS.names, line, line],
        [MERCHANTS.names, line],
    ]


def test_export_does_not_overwrite_existing_directory(spark, tmp_path):
    with pytest.raises(Exception, match="already exists"):
        export_csv(create_df(spark, PAIR_SCHEMA, []), tmp_path)


def test_rejects_header_with_reordered_columns(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("right,left\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, tmp_path, PAIR_SCHEMA).collect()
