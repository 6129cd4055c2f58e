"""Customer scores: how recently, how often and for how much each person bought."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.fractions import score
from starloom.plans.analytics import Star, customer_lifetime_value
from starloom.sources.sinks import staged


def customer_rfm_scores(star: Star) -> DataFrame:
    """Days since the last purchase, orders and spend of every person, each scored from 1 to 5 (best).

    A score is one plus the number of whole fifths of all persons that did
    worse, so persons with equal values share it.  Spend is compared in cents.
    """
    persons = staged(
        customer_lifetime_value(star).select(
            "id_negocio_cliente", F.unix_date("ultima_data").alias("ultimo_dia"), "pedidos", "receita", F.round("receita", 2).alias("valor")
        ),
        "persons",
    )
    latest = persons.agg(F.max("ultimo_dia")).first()[0]
    return persons.select(
        "id_negocio_cliente",
        (F.lit(latest) - F.col("ultimo_dia")).cast("int").alias("dias"),
        "pedidos",
        "receita",
        score(persons, "ultimo_dia").alias("nota_recencia"),
        score(persons, "pedidos").alias("nota_frequencia"),
        score(persons, "valor").alias("nota_valor"),
    )
