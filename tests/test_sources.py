"""Tests for file sources and persisted tables. The malformed CSV here is synthetic test data."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id

from tests.comparison import collect_sorted_rows
from tierwise import session
from tierwise.roles import ID_COL, LABEL_COL, TEXT_COL
from tierwise.sources import clustered, csv, lines, schemas, versioned
from tierwise.sources.tables import TableReader


def test_csv_export_round_trips_and_overwrites_previous_export(spark, table, tmp_path):
    ids = ["NA", " padded ", 'a,"b"', "back\\slash", "two\nlines", "#1", "🤕"]
    path = str(tmp_path / "export")
    csv.write_csv(table(schemas.SUBMISSION_SCHEMA, [("old", 1)]), path)
    csv.write_csv(
        table(schemas.SUBMISSION_SCHEMA, [(visit_id, 2) for visit_id in ids]), path
    )
    assert collect_sorted_rows(
        csv.read_export(spark, path, schemas.SUBMISSION_SCHEMA)
    ) == [(visit_id, 2) for visit_id in sorted(ids)]


def test_csv_columns_are_matched_by_name_and_undeclared_types_are_inferred(
    spark, tmp_path
):
    (tmp_path / "train.csv").write_text(
        f'{LABEL_COL},{ID_COL},spo2,whole,gappy,wordy\n3.0,007,97,1,1,1\nNA,8,None,2,,"x, ""y"""\n'
    )
    visits_df = TableReader(spark, str(tmp_path)).visits_train
    assert [dtype for _, dtype in visits_df.dtypes] == [
        "int",
        "string",
        "double",
        "bigint",
        "double",
        "string",
    ]
    assert collect_sorted_rows(visits_df) == [
        (None, "8", None, 2, None, 'x, "y"'),
        (3, "007", 97.0, 1, 1.0, "1"),
    ]


def test_complaints_csv_supports_multiline_fields(spark, tmp_path):
    (tmp_path / "chief_complaints.csv").write_text(
        f'{ID_COL},{TEXT_COL}\na,"fell,\nhit head "\nb,n/a\n'
    )
    assert collect_sorted_rows(TableReader(spark, str(tmp_path)).chief_complaints) == [
        ("a", "fell,\nhit head "),
        ("b", None),
    ]


def test_malformed_number_in_clean_input_fails_the_job(spark, tmp_path):
    (tmp_path / "test.csv").write_text(f"{ID_COL},systolic_bp\na,120/80\n")
    with pytest.raises(
        PySparkException, match="Malformed number in systolic_bp: 120/80"
    ):
        TableReader(spark, str(tmp_path)).visits_test.collect()


def test_parquet_columns_are_cast_to_declared_types(spark, table, tmp_path):
    table(f"{ID_COL} bigint, spo2 int", [(7, 97)]).write.parquet(
        str(tmp_path / "visits_test.parquet")
    )
    assert TableReader(spark, str(tmp_path)).visits_test.dtypes == [
        (ID_COL, "string"),
        ("spo2", "double"),
    ]


def test_missing_table_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="patient_history.csv"):
        TableReader(spark, str(tmp_path)).patient_history.collect()


def test_lines_are_numbered_in_order_across_files_and_splits(spark, tmp_path):
    for name in "ba":
        (tmp_path / name).write_text("".join(f"{name}{n}\n" for n in range(300)))
    with session.setting(spark, "spark.sql.files.maxPartitionBytes", 400):
        numbered_lines = collect_sorted_rows(lines.read_lines(spark, str(tmp_path)))
    expected_lines = [(name, f"{name}{n}") for name in "ab" for n in range(300)]
    assert numbered_lines == [
        (line_number, *line) for line_number, line in enumerate(expected_lines, 1)
    ]


@pytest.fixture
def stored(spark, table, tmp_path):
    versioned_table = versioned.VersionedTable(
        spark, str(tmp_path), "key string, value int", ["key"]
    )
    versioned_table.replace(0, table(versioned_table.schema, [("a", 1), ("b", 1)]))
    return versioned_table


@pytest.mark.parametrize("max_change_sets", [2, 16])
def test_upserts_insert_update_and_delete(stored, table, monkeypatch, max_change_sets):
    monkeypatch.setattr(versioned, "MAX_CHANGE_SETS", max_change_sets)
    for version, rows in enumerate(
        [[("a", 2), ("c", None)], [("a", 0), ("b", 0)], [("b", 3)]], 1
    ):
        stored.upsert(
            version, table(stored.schema, rows), delete_where=col("value") == 0
        )
    assert collect_sorted_rows(stored.read()) == [("b", 3), ("c", None)]
    assert collect_sorted_rows(stored.read(before=2)) == [
        ("a", 2),
        ("b", 1),
        ("c", None),
    ]


def test_upsert_is_atomic_and_idempotent_per_version(spark, stored, table):
    failing_df = spark.range(1).select(
        lit("a").alias("key"), raise_error("lost").cast("int").alias("value")
    )
    with pytest.raises(PySparkException):
        stored.upsert(1, failing_df)
    assert (collect_sorted_rows(stored.read()), stored.next_version()) == (
        [("a", 1), ("b", 1)],
        1,
    )
    for value in (5, 6):
        stored.upsert(1, table(stored.schema, [("a", value)]))
    assert collect_sorted_rows(stored.read()) == [("a", 5), ("b", 1)]


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(session.CHECKPOINT_DIR_KEY))
    assert Path(session.create_scratch_dir(spark, "test")).parent == checkpoint_dir
    assert str(checkpoint_dir) in spark.sparkContext.getCheckpointDir()


def test_materialized_table_is_deleted_on_context_exit(spark):
    with session.materialized(spark.range(3)) as materialized_df:
        scratch_dir = Path(urlparse(materialized_df.inputFiles()[0]).path).parent
        assert materialized_df.count() == 3
    assert not scratch_dir.exists()


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR_KEY):
        session.get_checkpoint_dir(cluster_session)


def test_csv_without_multiline_fields_is_split_across_tasks(spark, tmp_path):
    rows = "".join(f'v{n},"cut, ""deep""",5" nail\n' for n in range(3000))
    (tmp_path / "chief_complaints.csv").write_text(
        f"{ID_COL},{TEXT_COL},entry_channel\n{rows}"
    )
    with session.setting(spark, "spark.sql.files.maxPartitionBytes", 20_000):
        complaints_df = TableReader(spark, str(tmp_path)).chief_complaints
        partition_counts = (
            complaints_df.groupBy(spark_partition_id(), TEXT_COL).count().collect()
        )
    assert len(partition_counts) > 3 and {
        row[TEXT_COL] for row in partition_counts
    } == {'cut, "deep"'}
    assert sum(row["count"] for row in partition_counts) == 3000


def test_multiline_csv_requires_opt_in_and_is_parsed_once(spark, tmp_path):
    path = tmp_path / "complaints.csv"
    path.write_text(f'{ID_COL},{TEXT_COL}\na,"fell\nb,down"\n')
    with pytest.raises(ValueError, match="line break"):
        csv.read_csv(spark, str(path), schemas.COMPLAINTS_SCHEMA)
    parsed_df = csv.read_csv(
        spark, str(path), schemas.COMPLAINTS_SCHEMA, multiline=True
    )
    assert collect_sorted_rows(parsed_df) == [("a", "fell\nb,down")]
    assert all(name.endswith(".parquet") for name in parsed_df.inputFiles())


def test_bucketed_copy_prunes_buckets_and_refreshes_when_source_changes(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(clustered, "ROWS_PER_CLUSTER", 50)
    source_path = str(tmp_path / "the source")
    bucketed_copy = clustered.BucketedCopy(
        spark,
        str(tmp_path / "copy"),
        "key",
        source_path,
        lambda: spark.read.parquet(source_path),
    )
    batch_df = table("key string", [("7",), ("7",), ("new",), (None,)])
    spark.range(2000).selectExpr(
        "string(id % 1000) AS key", "id % 1000 AS cluster"
    ).write.parquet(source_path)
    for _ in range(2):
        matched_df = bucketed_copy.rows_for(batch_df)
        assert collect_sorted_rows(matched_df) == [
            ("7", 7)
        ] and bucketed_copy.versions() == [0]
    assert (
        len(matched_df.inputFiles())
        <= 3
        < len(list((tmp_path / "copy").rglob("*.parquet")))
        == 40
    )

    table("key string, cluster long", [("new", 1)]).write.mode("append").parquet(
        source_path
    )
    assert collect_sorted_rows(bucketed_copy.rows_for(batch_df)) == [
        ("7", 7),
        ("new", 1),
    ]
    assert bucketed_copy.versions() == [1]


def test_long_running_writer_deletes_its_own_superseded_versions(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_CHANGE_SETS", 2)
    schema = "key int, value int"
    versioned.VersionedTable(spark, str(tmp_path), schema, ["key"]).upsert(
        0, table(schema, [(9, 9)])
    )
    versioned_table = versioned.VersionedTable(spark, str(tmp_path), schema, ["key"])
    for version in range(1, 8):
        versioned_table.upsert(version, table(schema, [(version % 2, version)]))
    remaining_versions = sorted(
        (path.parent.name, int(path.name)) for path in tmp_path.glob("*/*")
    )
    assert remaining_versions == [
        ("changes", 0),
        ("changes", 6),
        ("changes", 7),
        ("snapshots", 5),
        ("snapshots", 7),
    ]
    assert collect_sorted_rows(versioned_table.read()) == [(0, 6), (1, 7), (9, 9)]
    assert collect_sorted_rows(versioned_table.read(before=7)) == [
        (0, 6),
        (1, 5),
        (9, 9),
    ]
