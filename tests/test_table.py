import pytest
from pyspark.errors import PySparkException

from hypsomap.sinks import table as table_module
from hypsomap.sinks.table import Table


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(
        list(pairs), "key int, value string"
    ).coalesce(1)


@pytest.fixture
def table(spark, tmp_path, rows):
    return Table(spark, tmp_path / "with space", ["key"]).replace(
        rows((1, "a"), (2, "b")), step=1
    )


def _read_sorted_rows(table):
    return sorted(map(tuple, Table(table.spark, table.path).read().collect()))


def test_read_raises_when_table_has_no_commit(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path).read()


def test_replace_overwrites_all_rows_without_breaking_existing_readers(table, rows):
    snapshot_df = table.read()
    old_folders = table.folders()
    table.replace(rows((3, "c")))
    assert (_read_sorted_rows(table), table.notes) == ([(3, "c")], {})
    assert snapshot_df.count() == 2
    assert table.unused_folders() == old_folders


@pytest.mark.parametrize("change", [Table.replace, Table.append, Table.upsert])
def test_failed_write_leaves_table_unchanged(spark, table, change):
    failing_df = spark.range(4).selectExpr(
        "int(id) AS key", "if(id < 3, 'x', raise_error('lost')) AS value"
    )
    with pytest.raises(PySparkException, match="lost"):
        change(table, failing_df, step=2)
    assert _read_sorted_rows(table) == [(1, "a"), (2, "b")]
    assert Table(spark, table.path).notes == {"step": 1}


def test_upsert_replaces_all_rows_with_matching_keys(table, rows):
    table.upsert(rows((2, "c"), (2, "d"), (3, "e"), (3, "f"))).upsert(
        rows((3, "g"))
    ).append(rows((4, "h")))
    assert _read_sorted_rows(table) == [
        (1, "a"),
        (2, "c"),
        (2, "d"),
        (3, "g"),
        (4, "h"),
    ]


def test_accumulated_patches_are_compacted(table, rows, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_PATCHES", 2)
    table.upsert(rows((2, "c"))).upsert(rows((2, "d"), (3, "e")), step=3).upsert(
        rows((1, "f"))
    )
    assert (len(table.folders()), table.notes) == (2, {"step": 3})
    assert _read_sorted_rows(table) == [(1, "f"), (2, "d"), (3, "e")]
    assert table.last_written().collect() == [(1, "f")]


def test_stale_writer_fails_on_commit_conflict(spark, table, rows):
    Table(spark, table.path).append(rows((3, "first")))
    with pytest.raises(FileExistsError):
        table.append(rows((3, "second")))
    assert _read_sorted_rows(table)[-1] == (3, "first")


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(table, rows):
    table.upsert(rows((1, "c")).selectExpr("key", "7 AS extra"))
    assert _read_sorted_rows(table) == [(1, None, 7), (2, "b", None)]
    with pytest.raises(ValueError, match="has value:string, not value:int"):
        table.append(rows((3, "c")).selectExpr("key", "7 AS value"))


def test_replace_partitions_preserves_other_partitions(spark, tmp_path, rows):
    table = Table(spark, tmp_path, ["value", "key"], partition="value").replace(
        rows((1, "a-0"), (2, "b-0"))
    )
    table.upsert(rows((3, "a-1"), (2, "b-0"))).replace_partitions(
        "a-", rows((4, "a-0"))
    )
    assert _read_sorted_rows(table) == [(2, "b-0"), (4, "a-0")]
    assert table.last_written().collect() == [(4, "a-0")]
    assert _read_sorted_rows(table.replace_partitions("b-", rows())) == [(4, "a-0")]
