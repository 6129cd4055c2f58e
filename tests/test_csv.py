import pytest

from starloom.sources.csv import read_csv_by_name, read_csv_declared

SCHEMA = "id STRING, a DOUBLE, b DOUBLE"


@pytest.fixture
def export(workdir):
    path = f"{workdir}/x.csv"
    with open(path, "w") as f:
        f.write("id,ts,a,b\nx,2018-01-02 03:04:05,10.5,2.5\ny,,oops,1\n")
    return path


def test_positional_binding_shifts_values(spark, export):
    rows = read_csv_declared(spark, export, SCHEMA).collect()
    assert tuple(rows[0]) == ("x", None, 10.5)


def test_binding_by_name(spark, export):
    rows = read_csv_by_name(spark, export, SCHEMA).collect()
    assert [tuple(r) for r in rows] == [("x", 10.5, 2.5), ("y", None, 1.0)]


def test_missing_declared_column_is_an_error(spark, export):
    with pytest.raises(ValueError, match="zzz"):
        read_csv_by_name(spark, export, "id STRING, zzz INT")


def test_each_file_is_bound_by_its_own_header(spark, workdir):
    for name, text in (("a", "x,y,X\n1,one,9\n"), ("b c", "extra,y,x\n0,two,2\n")):
        with open(f"{workdir}/{name}.csv", "w", encoding="utf-8") as f:
            f.write(text)
    got = read_csv_by_name(spark, workdir, "x int, y string")
    assert sorted(map(tuple, got.collect())) == [(1, "one"), (2, "two")]
