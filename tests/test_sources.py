import csv
import random
import uuid
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from forecourt.functions.records import RENTAL_END, RENTAL_START
from forecourt.ingest.extracts import assignments_per_station, extract_booking_times
from forecourt.ingest.snapshot import open_snapshot, source_snapshot
from forecourt.plans.monthly import monthly_utilisation
from forecourt.session import temporary_conf
from forecourt.settings import EXAMPLE, Region
from forecourt.sources.jdbc import Database, SqlTable
from forecourt.sources.schemas import SchemaError
from forecourt.sources.tables import SourceError, load_table
from forecourt.sources.tracker import HEADERS, TrackerExport
from tests.awkward_tables import EDGE_CASE_TEXTS
from tests.helpers import (
    ts,
    to_multiset,
    get_executed_plan,
    count_spark_jobs,
    jvm_zone,
    collect_rows,
)


def create_embedded_database(spark, *statements):
    """Create an in-memory Derby database in Spark's JVM, so no server is needed."""
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    connection = spark._jvm.java.sql.DriverManager.getConnection(f"{url};create=true")
    for statement in statements:
        connection.createStatement().execute(statement)
    connection.close()
    return Database(url, connections=3)


@pytest.fixture(scope="module")
def saves(spark):
    database = create_embedded_database(
        spark,
        'CREATE TABLE "core-db"."saves" ("KEY" BIGINT, "created_at" TIMESTAMP)',
        f"""INSERT INTO "core-db"."saves" VALUES
            (1, '1000-01-01 00:00:00'), (1, '2020-10-25 02:30:00.000001'),
            (1, '2021-01-01 00:00:00'), (NULL, '2021-01-02 00:00:00'), (NULL, NULL),
            ({2**63 - 1}, '2021-10-03 23:59:59'), ({1 - 2**63}, '2021-10-03 23:59:59.5')""",
    )
    return SqlTable(
        database, "saves", "core-db", "reservation_id", {"reservation_id": "KEY"}
    )


def write_export(path, header, records, **csv_options):
    encoding = csv_options.pop("encoding", "utf-8")
    with open(path, "w", newline="", encoding=encoding) as file:
        csv.writer(file, **csv_options).writerows([header, *records])


def test_load_table_conforms_schema_and_optionally_keeps_extra_columns(spark):
    charge_df = spark.sql(
        "SELECT 'x' AS `a.b c`, 7 AS ID, '2021-09-05 10:11' AS Deleted_At"
    )
    source = {"charge": charge_df}
    df = load_table(spark, source, "charge", keep_extra=True)
    assert df.dtypes == [
        ("id", "bigint"),
        ("deleted_at", "timestamp_ntz"),
        ("a.b c", "string"),
    ]
    assert collect_rows(load_table(spark, source, "charge")) == [
        (7, ts("2021-09-05 10:11"))
    ]


def test_all_schema_errors_are_reported_together(spark):
    with pytest.raises(
        SchemaError, match="id is double, not bigint; deleted_at is missing"
    ):
        load_table(spark, {"charge": spark.sql("SELECT 1.5D AS id")}, "charge")
    with pytest.raises(SourceError, match="no table charge"):
        load_table(spark, {}, "charge")


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
def test_partitioned_jdbc_read_preserves_values(spark, saves, zone):
    with jvm_zone(spark, zone):
        df = saves.read(spark)
        assert df.columns == ["reservation_id", "created_at"]
        assert "numPartitions=3" in get_executed_plan(df)
        assert to_multiset(df) == to_multiset(
            [
                (1, ts("1000-01-01")),
                (1, ts("2020-10-25 02:30:00.000001")),
                (1, ts("2021-01-01")),
                (None, ts("2021-01-02")),
                (None, None),
                (2**63 - 1, ts("2021-10-03 23:59:59")),
                (1 - 2**63, ts("2021-10-03 23:59:59.5")),
            ]
        )


@pytest.mark.parametrize("oddities", [[2**62], ["NULL"] * 90, [50] * 90])
def test_jdbc_partitions_are_balanced_with_skewed_keys(spark, oddities):
    ids = random.Random(0).sample([*range(200), *oddities], 200 + len(oddities))
    insert_sql = f"INSERT INTO t VALUES {', '.join(f'({value})' for value in ids)}"
    database = create_embedded_database(spark, "CREATE TABLE t (id BIGINT)", insert_sql)
    df = SqlTable(replace(database, connections=6), "T", split_by="ID").read(spark)
    partition_sizes = [
        size for _, size in collect_rows(df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == len(ids) and max(partition_sizes) <= 2 * len(ids) / 6


@pytest.mark.parametrize(
    "key",
    [
        "-n",
        "MOD(n * 919, 40000)",
        f"MOD(n, 4) * {2**61} + n",
        "CASE WHEN MOD(n, 8) > 0 THEN n END",
    ],
    ids=["falling", "scattered", "interleaved", "with nulls"],
)
def test_large_table_is_partitioned_evenly_regardless_of_row_order(spark, key):
    database = create_embedded_database(
        spark,
        "CREATE TABLE digits (d BIGINT)",
        f"INSERT INTO digits VALUES {', '.join(map(str, range(200)))}",
        "CREATE TABLE t (n BIGINT, id BIGINT)",
        f"""INSERT INTO t SELECT n, {key}
            FROM (SELECT ROW_NUMBER() OVER () AS n FROM digits a, digits b) numbers""",
    )
    df = SqlTable(replace(database, connections=8), "T", split_by="ID").read(spark)
    partition_sizes = [
        size for _, size in collect_rows(df.groupBy(F.spark_partition_id()).count())
    ]
    assert to_multiset(df.select("n")) == to_multiset(spark.range(1, 40_001))
    assert max(partition_sizes) <= 1.5 * 40_000 / 8


def test_jdbc_source_supports_custom_query_with_filter(spark, saves):
    distinct_keys_sql = f'SELECT DISTINCT "KEY" FROM {saves.qualified_name}'
    table = replace(saves, statement=distinct_keys_sql, where='"KEY" > 0')
    assert to_multiset(table.read(spark)) == to_multiset([(1,), (2**63 - 1,)])


def test_filters_are_pushed_down_to_database(spark, saves):
    undated_df = saves.read(spark).filter("created_at IS NULL")
    assert "*IsNull(created_at)" in get_executed_plan(undated_df)
    assert collect_rows(undated_df) == [(None, None)]


@pytest.mark.parametrize("kind", ["VARCHAR(20)", "CLOB"])
def test_jdbc_string_comparisons_are_exact(spark, kind):
    database = create_embedded_database(
        spark,
        f"CREATE TABLE t (name {kind})",
        "INSERT INTO t VALUES 'Test', 'Test ', NULL",
    )
    names_df = SqlTable(database, "T").read(spark)
    assert collect_rows(names_df.filter("name = 'Test'")) == [("Test",)]
    assert collect_rows(names_df.filter("name NOT IN ('Test', 'Headquarters')")) == [
        ("Test ",)
    ]
    assert collect_rows(names_df.filter("name IS NULL")) == [(None,)]


def test_jdbc_read_works_when_session_preserves_char_varchar_types(spark):
    database = create_embedded_database(
        spark,
        "CREATE TABLE t (id INT, code CHAR(2), name VARCHAR(20), saved TIMESTAMP)",
        "INSERT INTO t VALUES (1, 'DE', 'Test ', '2021-01-01 10:00:00.5')",
    )
    table = SqlTable(replace(database, options={"customSchema": "ID bigint"}), "T")
    with temporary_conf(spark, {"spark.sql.preserveCharVarcharTypeInfo": "true"}):
        df = table.read(spark)
        assert [dtype for _, dtype in df.dtypes] == [
            "bigint",
            "string",
            "string",
            "timestamp_ntz",
        ]
        assert collect_rows(df) == [(1, "DE", "Test ", ts("2021-01-01 10:00:00.5"))]


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
def test_booking_time_aggregation_is_pushed_down_and_respects_bounds(
    spark, saves, zone
):
    with jvm_zone(spark, zone):
        since = ts("2020-09-20 22:00")
        until = ts("2021-10-03 23:59:59")
        booking_times_df = extract_booking_times(spark, saves, since, until)
        assert "Aggregate" not in get_executed_plan(booking_times_df)
        assert dict(collect_rows(booking_times_df)) == {
            1: ts("2020-10-25 02:30:00.000001"),
            None: ts("2021-01-02"),
            2**63 - 1: ts("2021-10-03 23:59:59"),
        }


def test_cross_database_join_works_directly_and_from_snapshot(spark, tmp_path):
    core_db = create_embedded_database(
        spark,
        """CREATE TABLE assignments (seq INT, reservation_id INT, vehicle_id INT,
                                     pickup_station_id INT, deleted_at TIMESTAMP)""",
        """INSERT INTO assignments (seq, reservation_id, pickup_station_id)
           VALUES (1, 1, 1), (2, 1, 1), (3, NULL, 1), (4, 2, 2), (5, 3, 3)""",
    )
    fleet_db = create_embedded_database(
        spark,
        """CREATE TABLE sites (id INT, name VARCHAR(20), business_id INT,
                               created_at TIMESTAMP, deleted_at TIMESTAMP)""",
        "INSERT INTO sites (id, name) VALUES (1, 'Süd'), (2, 'Test'), (3, 'Test ')",
    )
    source = {
        "rental_vehicles": SqlTable(core_db, "ASSIGNMENTS", split_by="SEQ"),
        "locations": SqlTable(fleet_db, "SITES"),
    }
    source_snapshot(spark, source, output=tmp_path, names=list(source))
    for tables in (source, open_snapshot(spark, tmp_path, EXAMPLE.run_date)):
        counts_df = assignments_per_station(spark, tables)
        assert to_multiset(counts_df) == to_multiset(
            [(1, "Süd", 3, 1), (3, "Test ", 1, 1)]
        )


def test_monthly_utilisation_reads_regional_database_with_column_mapping(spark):
    database = create_embedded_database(
        spark,
        "CREATE TABLE cars (id INT, site INT, created_at TIMESTAMP, deleted_at TIMESTAMP)",
        "INSERT INTO cars VALUES (1, 1, '2021-09-30 23:43:19', NULL)",
        "CREATE TABLE sites (id INT, name VARCHAR(20), deleted_at TIMESTAMP)",
        "INSERT INTO sites VALUES (1, 'Test', NULL)",
        "CREATE TABLE hires (state VARCHAR(9), a TIMESTAMP, b TIMESTAMP, deleted_at TIMESTAMP)",
        "INSERT INTO hires VALUES ('PENDING', '2021-08-01 00:00:00', '2021-09-01 00:02:05', NULL)",
    )
    hire_columns = {"reservation_status": "STATE", RENTAL_START: "A", RENTAL_END: "B"}
    source = {
        "vehicles": SqlTable(
            database, "CARS", columns={"vehicle_id": "ID", "station_id": "SITE"}
        ),
        "locations": SqlTable(database, "SITES"),
        "reservations": SqlTable(database, "HIRES", columns=hire_columns),
    }
    result_df = monthly_utilisation(
        spark, {}, replace(EXAMPLE, regions=[Region("C", source=source)])
    )
    assert collect_rows(result_df) == [("C", 1, 1_000, 16, 125, 2, 0.125)]
    plan = get_executed_plan(result_df)
    assert """\"CREATED_AT" <= '2021-09-30 23:59:59.000000'""" in plan
    assert (
        """\"A" <= '2021-09-30 23:59:59.000000') AND "B" >= '2021-09-01 00:00:00"""
        in plan
    )


def test_repr_hides_secrets_and_identifiers_are_quoted_per_dialect():
    # The host and password are dummy test values.
    database = Database(
        "jdbc:mariadb://db.example.com/?password=hunter2", {"password": "hunter2"}
    )
    table = SqlTable(database, "odd`name", "a-b")
    assert "hunter2" not in repr(table)
    assert table.qualified_name == "`a-b`.`odd``name`"


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_export_text_round_trips(spark, tmp_path, line_end):
    # The garbled text is synthetic test data.
    rng, tokens = random.Random(3), ["\r\n", *"\r\n\",\\ \t#'aé🚗"]
    records = [[text] * 10 for text in [*EDGE_CASE_TEXTS, "long " * 50_000]] + [
        ["".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(10)]
        for _ in range(20_000)
    ]
    header = [*HEADERS, "Custom field", "Custom field"]
    write_export(tmp_path / "export.csv", header, records, lineterminator=line_end)
    actual = to_multiset(TrackerExport(tmp_path).read(spark))
    expected = to_multiset([text or None for text in record[:8]] for record in records)
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == ([], [])


def test_each_export_is_parsed_with_its_own_header(spark, tmp_path):
    wide_header = ["Comment", "Comment", "two\nlines", *reversed(HEADERS), "Status"]
    write_export(
        tmp_path / "a.csv", list(HEADERS), [list("12345678")], encoding="utf-8-sig"
    )
    write_export(tmp_path / "b [2] 100%.csv", wide_header, [list("xxxhgfedcbax")])
    write_export(tmp_path / "c.csv", wide_header, [])
    issues_df = load_table(spark, {"issues": TrackerExport(tmp_path)}, "issues")
    assert to_multiset(issues_df) == to_multiset(["12345678", "abcdefgh"])


def test_long_multiline_header_is_supported(spark, tmp_path):
    records = [list("x12345678"), ["x", "short"]]
    write_export(tmp_path / "a.csv", ["line\n" * 150, *HEADERS], records)
    assert to_multiset(TrackerExport(tmp_path).read(spark)) == to_multiset(
        ["12345678", ["short", *[None] * 7]]
    )


def test_spark_job_count_is_independent_of_header_layout_count(spark, tmp_path):
    def count_read_jobs(num_layouts):
        for i in range(num_layouts):
            write_export(tmp_path / f"{i}.csv", ["Comment"] * i + list(HEADERS), [])
        return count_spark_jobs(
            spark, lambda: TrackerExport(tmp_path).read(spark).collect()
        )

    assert count_read_jobs(1) == count_read_jobs(20)


def test_read_fails_if_any_export_lacks_required_column(spark, tmp_path):
    write_export(tmp_path / "a.csv", list(HEADERS), [])
    write_export(tmp_path / "b.csv", [name for name in HEADERS if name != "Status"], [])
    with pytest.raises(SchemaError, match=r"b\.csv lacks the columns \['Status'\]"):
        TrackerExport(tmp_path).read(spark)
