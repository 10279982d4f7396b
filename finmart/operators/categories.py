"""The category tree of each tenant, and the income statement along it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.operators.reports import CANCELLED, data_ref
from finmart.schemas import KEYS, MONEY_SUM
from finmart.session import checkpoint_root


def category_branches(categories: DataFrame) -> DataFrame:
    """Each category with itself and every category above it: (empresa_id, categoria_id, acima).

    Trees may have any depth, and parents may form a loop, whose categories are then all
    above each other. Each round doubles the distance covered, so a tree of depth ``d``
    takes about log2(d) rounds; each is checkpointed.
    """
    checkpoint_root(categories.sparkSession)
    known = categories.select("empresa_id", "categoria_id").distinct()
    parent = F.col("categoria_pai_id").alias("acima")
    # ``steps`` leads from a category to the one that lies as far above it as ``above`` reaches.
    steps = categories.select("empresa_id", "categoria_id", parent).join(
        known.withColumnRenamed("categoria_id", "acima"), ["empresa_id", "acima"], "left_semi").select(
        "empresa_id", "categoria_id", "acima").checkpoint()
    above = known.withColumn("acima", F.col("categoria_id")).checkpoint()
    found, before = above.count(), -1
    while found > before:
        def from_there(pairs: DataFrame) -> DataFrame:
            onward = pairs.select("empresa_id", F.col("categoria_id").alias("via"), F.col("acima").alias("further"))
            return (steps.withColumnRenamed("acima", "via").join(onward, ["empresa_id", "via"])
                    .select("empresa_id", "categoria_id", F.col("further").alias("acima")))

        above, steps = above.unionByName(from_there(above)).distinct().checkpoint(), from_there(steps).checkpoint()
        found, before = above.count(), found
    return above


def income_statement_tree(installments: DataFrame, categories: DataFrame) -> DataFrame:
    """Per tenant, month and category: its own forecast and realized amounts, and those of
    its whole branch, which is the category and all below it.

    Entries that are not cancelled count in the month of their cash date; those without a
    known category are left out. ``nivel`` is the number of categories above. Should a
    category be listed twice, one of its rows counts.

    Facts are summed per category and month first, so only sums are carried up the tree.
    """
    keys = list(KEYS["dim_categoria"])
    listed = categories.groupBy(*keys).agg(F.min(F.struct("categoria_pai_id", "nome", "tipo")).alias("c")).select(*keys, "c.*")
    branches = category_branches(listed)
    levels = branches.groupBy(*keys).agg((F.count("*") - 1).cast("int").alias("nivel"))
    status = F.col("status")
    own = (installments.where(status.isNull() | (status != CANCELLED))
           .groupBy(*keys, F.trunc(data_ref(), "month").alias("mes"))
           .agg(F.sum("valor_previsto").alias("previsto"), F.sum("valor_pago").alias("realizado"), F.count("*").alias("qtd")))
    is_own = F.col("categoria_id") == F.col("acima")

    def total(amount: str, name: str, when=F.lit(True)):
        return F.coalesce(F.sum(F.when(when, F.col(amount))), F.lit(0)).cast(MONEY_SUM).alias(name)

    sums = own.join(branches, keys).groupBy("empresa_id", "mes", "acima").agg(
        total("previsto", "previsto", is_own), total("realizado", "realizado", is_own),
        total("previsto", "previsto_total"), total("realizado", "realizado_total"), F.sum("qtd").alias("qtd_total"))
    named = listed.join(levels, keys).select(*keys, F.col("nome").alias("categoria"), "tipo", "nivel")
    return sums.withColumnRenamed("acima", "categoria_id").join(named, keys).select(
        "empresa_id", "mes", "categoria_id", "categoria", "tipo", "nivel", "previsto", "realizado",
        "previsto_total", "realizado_total", "qtd_total")
