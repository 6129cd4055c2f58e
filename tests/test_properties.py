import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.operators.dimension import DimensionSpec, dependency_order
from starloom.operators.skew import salted_join

keys = st.sampled_from(["a", "b", "c", "d", None])


@settings(max_examples=15, deadline=None)
@given(
    left=st.lists(st.tuples(keys, st.integers(0, 5)), max_size=40),
    right=st.lists(st.tuples(keys, st.integers(0, 3)), max_size=8),
    hot=st.lists(st.tuples(st.sampled_from(["a", "b", "zz"]), st.integers(2, 5)), max_size=3, unique_by=lambda t: t[0]),
    how=st.sampled_from(["left", "inner"]),
)
def test_salted_join_equals_plain_join(spark, left, right, hot, how):
    lft = spark.createDataFrame(left, "k string, v int")
    rgt = spark.createDataFrame(right, "rk string, w int")
    plain = lft.join(rgt, lft.k == rgt.rk, how)
    salted = salted_join(lft, rgt, "k", "rk", how, hot)
    assert sorted(map(tuple, salted.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)


def _spec(name, *deps):
    return DimensionSpec(name, f"id_{name}", ("x",), lambda src, built: None, depends_on=deps)


def test_dependency_order():
    order = [s.name for s in dependency_order([_spec("c", "a"), _spec("b"), _spec("a")])]
    assert order.index("a") < order.index("c") and set(order) == {"a", "b", "c"}
    with pytest.raises(ValueError, match="undeclared"):
        dependency_order([_spec("c", "nope")])
    with pytest.raises(ValueError, match="cycle"):
        dependency_order([_spec("a", "b"), _spec("b", "a")])
