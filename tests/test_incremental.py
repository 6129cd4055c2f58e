from starloom import jobs
from starloom.plans import incremental as inc
from tests.conftest import data_dir
from tests.landing_helper import cut_points, land


def _same(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_orders_that_land_after_their_lines_were_merged(spark, workdir):
    src = jobs.sources(spark, data_dir("sf0.001"))
    cuts = cut_points(src.purchase_lines, 3)
    lines, early, orders = f"{workdir}/lines", f"{workdir}/early", f"{workdir}/orders"
    land(src.purchase_lines, lines, cuts)
    land(src.purchases, orders, cuts)
    spark.read.parquet(f"{orders}/batch=1").write.parquet(f"{early}/batch=1")
    whole = f"{workdir}/whole"
    inc.merge_sales(spark, lines, orders, whole)
    for every in (None, 1):
        state = f"{workdir}/late-{every}"
        inc.merge_sales(spark, lines, early, state, compact_every=every)
        assert inc.current_sales_lines(spark, state).count() < inc.current_sales_lines(spark, whole).count()
        inc.merge_sales(spark, lines, orders, state, compact_every=every)
        assert _same(inc.current_sales_lines(spark, state), inc.current_sales_lines(spark, whole))
