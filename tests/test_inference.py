"""Column types inferred from text."""

from threatscope.plans import runs
from threatscope.sources.csv_lines import data_lines
from threatscope.sources.inference import infer_types, read_lines_inferred
from threatscope.sources.raw_files import read_logs_inferred
from threatscope.sources.tables import load


def test_the_narrowest_type_that_fits_every_value(spark):
    rows = [
        ("1", "1", "true", "2024-05-01T10:00:00", "10.0.0.1", None, "1", "9223372036854775807"),
        (None, "-2.5e3", "False", "2024-05-01 10:00:00.5", "10.0.0.2", None, "x", "9223372036854775808"),
    ]
    names = ["whole", "number", "flag", "time", "ip", "empty", "mixed", "huge"]
    texts = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))
    found = infer_types(texts)
    assert [found[n] for n in names] == ["bigint", "double", "boolean", "timestamp", "string", "string", "string", "double"]
    assert set(infer_types(texts.limit(0)).values()) == {"string"}


def test_lines_are_read_with_the_types_of_their_values(spark):
    def lines(size):
        data = f'2024-05-01T10:00:00,10.0.0.1,10.0.0.2:80,TCP,allowed,benign,ids,{size},"a, b",/'
        rows = [("f", 1, "header"), ("f", 2, data), ("f", 3, "N/A,10.0.0.1")]
        return spark.createDataFrame(rows, "file_path string, line_no bigint, line string")

    whole = read_lines_inferred(lines("12"))
    assert dict(whole.dtypes)["bytes_transferred"] == "bigint"
    assert {(r["timestamp"] is None, r["bytes_transferred"], r["user_agent"]) for r in whole.collect()} == {
        (False, 12, "a, b"),
        (True, None, None),
    }
    assert dict(read_lines_inferred(lines("12 kB")).dtypes)["bytes_transferred"] == "string"


def test_every_data_line_is_read(spark, sf_dir):
    found = runs.read_logs_inferred(spark, sf_dir)
    assert dict(found.dtypes)["timestamp"] == "timestamp"
    assert found.count() == data_lines(load(spark, sf_dir, "csv_lines")).count()


def test_files_are_read_with_the_names_of_their_header(spark, scratch):
    with open(f"{scratch}/log.csv", "w") as out:
        out.write("timestamp,dest_ip,bytes_transferred\nN/A,10.0.0.1,7\n2024-05-01T10:00:00,,8\n")
    found = read_logs_inferred(spark, f"{scratch}/log.csv")
    assert found.dtypes == [("timestamp", "timestamp"), ("dest_ip", "string"), ("bytes_transferred", "bigint")]
    assert {(r["timestamp"] is None, r["dest_ip"], r["bytes_transferred"]) for r in found.collect()} == {
        (True, "10.0.0.1", 7),
        (False, None, 8),
    }
