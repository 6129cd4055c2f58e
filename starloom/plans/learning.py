"""Models learnt from the star: freight quotes and order cancellation risk.

Features come from the exact-lookup fact joined back to its dimensions, so
the models see the same lines the reports count.  Rows are split into
training and held-out sets by a hash of the order id (about 80/20), which is
deterministic: reruns and other partitionings give the same split.  Both
jobs return the held-out quality of the model next to a naive baseline, so
a reader can decide whether the model is worth using.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.geo import haversine_km
from starloom.operators.changelog import latest_rows
from starloom.plans.analytics import exact_star
from starloom.plans.retail import CUSTOMER, FACT, GEO, PRODUCT, SELLER
from starloom.sources.tables import RetailSources

HELD_OUT_PERCENT = 20
CANCELLED = ("canceled", "unavailable")


def held_out(order_id: str = "id_pedido") -> F.Column:
    return F.pmod(F.xxhash64(F.col(order_id)), F.lit(100)) < HELD_OUT_PERCENT


def line_features(src: RetailSources) -> DataFrame:
    """Lines of the exact fact with price, freight, category, states and distance."""
    star = exact_star(src)
    geo = star[GEO].select("id_geolocalizacao", "latitude", "longitude")
    customers = star[CUSTOMER].join(geo, "id_geolocalizacao", "left").select(
        "id_cliente", "estado_cliente", F.col("latitude").alias("c_lat"), F.col("longitude").alias("c_lng")
    )
    sellers = star[SELLER].join(geo, "id_geolocalizacao", "left").select(
        "id_vendedor", "estado_vendedor", F.col("latitude").alias("s_lat"), F.col("longitude").alias("s_lng")
    )
    lines = (
        star[FACT]
        .join(star[PRODUCT].select("id_produto", "categoria_produto"), "id_produto")
        .join(customers, "id_cliente")
        .join(sellers, "id_vendedor")
    )
    return lines.select(
        "id_pedido",
        "preco",
        "valor_frete",
        "categoria_produto",
        F.coalesce("estado_cliente", F.lit("?")).alias("estado_cliente"),
        F.coalesce("estado_vendedor", F.lit("?")).alias("estado_vendedor"),
        haversine_km(F.col("c_lat"), F.col("c_lng"), F.col("s_lat"), F.col("s_lng")).alias("distancia_km"),
    )


def _encoded(categorical: list[str], numeric: list[str]) -> list:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in categorical]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in categorical], outputCols=[f"{c}_vec" for c in categorical])
    assembler = VectorAssembler(inputCols=numeric + [f"{c}_vec" for c in categorical], outputCol="features", handleInvalid="keep")
    return [*indexers, encoder, assembler]


def freight_value_regression(src: RetailSources, max_iter: int = 50) -> DataFrame:
    """Linear model of a line's freight on price, distance and category; held-out error against the mean."""
    rows = line_features(src).where(
        F.col("preco").isNotNull() & F.col("valor_frete").isNotNull() & F.col("distancia_km").isNotNull()
    )
    rows = rows.withColumn("held_out", held_out()).persist(StorageLevel.MEMORY_AND_DISK)
    train, test = rows.where(~F.col("held_out")), rows.where(F.col("held_out"))
    model = Pipeline(
        stages=[
            *_encoded(["categoria_produto"], ["preco", "distancia_km"]),
            LinearRegression(featuresCol="features", labelCol="valor_frete", maxIter=max_iter, regParam=0.01),
        ]
    ).fit(train)
    predicted = model.transform(test)
    mean_freight = train.agg(F.avg("valor_frete")).first()[0]
    baseline = test.withColumn("prediction", F.lit(mean_freight))
    metrics = []
    for name, scored in (("linear_regression", predicted), ("train_mean", baseline)):
        ev = RegressionEvaluator(labelCol="valor_frete", predictionCol="prediction")
        metrics.append(
            (
                name,
                scored.count(),
                ev.evaluate(scored, {ev.metricName: "rmse"}),
                ev.evaluate(scored, {ev.metricName: "mae"}),
                ev.evaluate(scored, {ev.metricName: "r2"}),
            )
        )
    rows.unpersist()
    spark = src.purchases.sparkSession
    return spark.createDataFrame(metrics, "model string, held_out_lines bigint, rmse double, mae double, r2 double")


def order_features(src: RetailSources) -> DataFrame:
    """One row per order: basket, money, main category, customer state, distance, outcome."""
    lines = line_features(src)
    per_order = lines.groupBy("id_pedido").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.sum("preco").alias("preco_total"),
        F.sum("valor_frete").alias("frete_total"),
        F.avg("distancia_km").alias("distancia_media_km"),
        F.max_by("categoria_produto", "preco").alias("categoria_principal"),
        F.first("estado_cliente").alias("estado_cliente"),
    )
    status = latest_rows(src.purchases.select("order_id", "order_status", "loaded_at"), ["order_id"], "loaded_at")
    outcome = status.select(
        F.col("order_id").alias("id_pedido"),
        F.lower(F.trim("order_status")).isin(list(CANCELLED)).cast("double").alias("label"),
    ).where(F.col("label").isNotNull())
    return per_order.join(outcome, "id_pedido")


def order_cancellation_classifier(src: RetailSources, max_iter: int = 50) -> DataFrame:
    """Logistic regression flagging orders that end canceled or unavailable; held-out AUC."""
    rows = order_features(src).na.fill(0.0, ["preco_total", "frete_total", "distancia_media_km"])
    rows = rows.withColumn("held_out", held_out()).persist(StorageLevel.MEMORY_AND_DISK)
    train, test = rows.where(~F.col("held_out")), rows.where(F.col("held_out"))
    model = Pipeline(
        stages=[
            *_encoded(["categoria_principal", "estado_cliente"], ["linhas", "preco_total", "frete_total", "distancia_media_km"]),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=0.01),
        ]
    ).fit(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("label").alias("base_rate"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
    ).first()
    rows.unpersist()
    spark = src.purchases.sparkSession
    return spark.createDataFrame(
        [("logistic_regression", stats["n"], float(auc), stats["accuracy"], stats["base_rate"])],
        "model string, held_out_orders bigint, auc double, accuracy double, base_rate double",
    )
