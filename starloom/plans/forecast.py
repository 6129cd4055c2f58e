"""Weekly revenue forecast per product category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.plans.analytics import Star, _dim, _keyed
from starloom.plans.measures import as_double, money_sum
from starloom.plans.retail import DATE, FACT, PRODUCT
from starloom.sources.sinks import staged

#: What a week counts against the one after it in a category's level.
MEMORY = 0.97
#: Weeks before last year's season with which it is compared.
SEASON_BASE = 13


def weekly_revenue(star: Star) -> DataFrame:
    """``categoria_produto, semana, receita``: week 0 ends on the last day of the calendar, earlier ones are negative."""
    latest = star[DATE].agg(F.max("data")).first()[0]
    per_day = (
        _keyed(star[FACT], "id_produto", "id_tempo")
        .groupBy("id_produto", "id_tempo")
        .agg(money_sum("preco").alias("receita"))
        .join(_dim(star, PRODUCT, "id_produto", "categoria_produto"), "id_produto")
        .join(_dim(star, DATE, "id_tempo", "data"), "id_tempo")
    )
    week = (-F.floor(F.date_diff(F.lit(latest), "data") / 7)).cast("int").alias("semana")
    weeks = per_day.groupBy("categoria_produto", week).agg(as_double(F.sum("receita")).alias("receita"))
    return weeks.withColumn("fim", F.lit(latest))


def category_revenue_forecast(star: Star) -> DataFrame:
    """Actual and forecast revenue of every category for the last four weeks and the next four.

    The last four weeks are a test: they are forecast from what was sold before
    them.  A forecast is the category's level, a mean of its weeks since its
    first sale in which recent ones count more, times the season: what all
    categories together earned in that week a year earlier, against the
    ``SEASON_BASE`` weeks before those.  Without so long a history
    there is no season.  Categories without earlier sales are forecast at 0.
    """
    weeks = staged(weekly_revenue(star), "weekly-revenue")
    sold = F.coalesce(F.nanvl("receita", F.lit(0.0)), F.lit(0.0))
    target = F.explode(F.sequence(F.lit(-3), F.lit(4))).alias("alvo")
    start = F.when(F.col("alvo") <= 0, -3).otherwise(1)  # the first week that the forecast may not know
    week = F.col("semana")

    known = week < start
    age = F.when(known, start - 1 - week)
    since_first = F.max(age) + 1
    weight = (1 - F.pow(F.lit(MEMORY), since_first)) / (1 - MEMORY)
    levels = (
        weeks.select("categoria_produto", "semana", "receita", "fim", sold.alias("vendido"), target)
        .groupBy("categoria_produto", "fim", "alvo")
        .agg(
            F.max(F.when(week == F.col("alvo"), F.struct(F.coalesce("receita", F.lit(0.0)).alias("receita")))).alias("real"),
            F.coalesce(as_double(money_sum(F.when(known, F.col("vendido") * F.pow(F.lit(MEMORY), age)))) / weight, F.lit(0.0)).alias("nivel"),
        )
    )
    base = week.between(start - 52 - SEASON_BASE, start - 53)
    seasons = (
        weeks.groupBy("semana")
        .agg(as_double(money_sum(sold)).alias("total"))
        .select("semana", "total", target)
        .groupBy(F.col("alvo").alias("semana_alvo"))
        .agg(
            F.sum(F.when(week == F.col("alvo") - 52, F.col("total"))).alias("then"),
            (as_double(money_sum(F.when(base, F.col("total")))) / SEASON_BASE).alias("before"),
            F.min(week - (start - 52 - SEASON_BASE)).alias("missing"),
        )
        .select("semana_alvo", F.when((F.col("missing") <= 0) & (F.col("before") > 0), F.coalesce("then", F.lit(0.0)) / F.col("before")).alias("estacao"))
    )
    actual = F.when(F.col("alvo") <= 0, F.coalesce("real.receita", F.lit(0.0)))
    return levels.join(seasons, F.col("alvo") == F.col("semana_alvo")).select(
        "categoria_produto",
        F.col("alvo").alias("semana"),
        F.date_add("fim", F.col("alvo") * 7 - 6).alias("inicio"),
        actual.alias("receita_real"),
        (F.col("nivel") * F.coalesce("estacao", F.lit(1.0))).alias("receita_prevista"),
    )
