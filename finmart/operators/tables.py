"""Table maintenance: integrity checks, tenant hard-delete, secret columns
and JSON export.

Tenant-level checks run in two phases: each table is first reduced to its
distinct tenant ids (partial aggregation leaves a few rows per map task),
those are matched against the tenant table, and only then are the big tables
joined with the small result. No big table is shuffled on ``empresa_id``,
where one tenant may hold a third of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.operators.mart import cross_ledger_keys

# Per table: how a row's key is shown in integrity reports.
ROW_KEY_TEXT = {
    "raw_eventos": lambda: F.concat_ws("/", F.col("endpoint"), F.col("id_externo")),
    "sync_control": lambda: F.col("run_id").cast("string"),
    "dim_categoria": lambda: F.col("categoria_id"),
    "fato_parcela": lambda: F.col("parcela_id"),
    "fato_venda": lambda: F.col("venda_id"),
}


def unknown_tenants(table: DataFrame, tenants: DataFrame) -> DataFrame:
    """Distinct ``empresa_id`` of ``table`` that no tenant id equals."""
    ids = tenants.select(F.col("id").alias("empresa_id"))
    return table.select("empresa_id").distinct().join(ids, "empresa_id", "left_anti")


def constraint_violations(tenants: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Records the relational source would reject.

    ``chave_repetida``: an external id staged under both payables and
    receivables (the installment fact key would repeat). ``tenant_desconhecido``:
    rows whose tenant is not in the tenant table. Columns: regra, tabela,
    empresa_id, chave."""
    out = (cross_ledger_keys(tables["raw_eventos"])
           .select(F.lit("chave_repetida").alias("regra"), F.lit("fato_parcela").alias("tabela"),
                   "empresa_id", F.col("id_externo").alias("chave")))
    for name, key in ROW_KEY_TEXT.items():
        if name not in tables:
            continue
        table = tables[name]
        bad = unknown_tenants(table, tenants)
        rows = (table.join(bad, "empresa_id", "left_semi")
                .select(F.lit("tenant_desconhecido").alias("regra"), F.lit(name).alias("tabela"),
                        "empresa_id", key().alias("chave")))
        out = out.unionByName(rows)
    return out.distinct()


def check_constraints(df: DataFrame, keys=(), not_null=(), unique=(), tenants=None,
                      tenant_column: str = "empresa_id") -> DataFrame:
    """Rows of ``df`` a relational table would reject, each with ``regra``:
    ``chave_repetida`` (key shared by several rows), ``chave_nula`` /
    ``coluna_nula`` (NULL in a key or required column), ``valor_repetido``
    (a non-NULL value of a ``unique`` column held by several rows) and
    ``tenant_desconhecido`` (tenant not in ``tenants``, when given)."""
    keys, not_null, unique = list(keys), list(not_null), list(unique)
    out = []
    if keys:
        repeated = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
                    .filter(F.col("__n") > 1).drop("__n"))
        out.append(df.join(repeated, keys, "left_semi").withColumn("regra", F.lit("chave_repetida")))
        out.append(df.filter(F.greatest(*[F.col(k).isNull() for k in keys]))
                   .withColumn("regra", F.lit("chave_nula")))
    if not_null:
        out.append(df.filter(F.greatest(*[F.col(c).isNull() for c in not_null]))
                   .withColumn("regra", F.lit("coluna_nula")))
    for col in unique:
        held = (df.filter(F.col(col).isNotNull()).groupBy(col)
                .agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") > 1).drop("__n"))
        out.append(df.join(held, col, "left_semi").withColumn("regra", F.lit("valor_repetido")))
    if tenants is not None:
        bad = unknown_tenants(df.select(F.col(tenant_column).alias("empresa_id")), tenants)
        out.append(df.join(bad.withColumnRenamed("empresa_id", tenant_column), tenant_column,
                           "left_semi").withColumn("regra", F.lit("tenant_desconhecido")))
    if not out:
        return df.limit(0).withColumn("regra", F.lit(None).cast("string"))
    result = out[0]
    for part in out[1:]:
        result = result.unionByName(part)
    return result.select(*df.columns, "regra")


def tenant_row_counts(tables: dict[str, DataFrame], deleted: DataFrame,
                      tenant_columns: dict[str, str]) -> DataFrame:
    """Rows of each deleted tenant in each table (0 included): empresa_id,
    tabela, removidas."""
    ids = deleted.select("empresa_id").distinct()
    counts = None
    for name, table in tables.items():
        col = tenant_columns.get(name, "empresa_id")
        c = (table.select(F.col(col).alias("empresa_id"))
             .join(ids, "empresa_id", "left_semi")
             .groupBy("empresa_id").agg(F.count(F.lit(1)).alias("n"))
             .select("empresa_id", F.lit(name).alias("tabela"), "n"))
        counts = c if counts is None else counts.unionByName(c)
    grid = ids.select("empresa_id", F.explode(F.array(*[F.lit(n) for n in tables])).alias("tabela"))
    return (grid.join(counts, ["empresa_id", "tabela"], "left")
            .select("empresa_id", "tabela", F.coalesce("n", F.lit(0)).cast("bigint")
                    .alias("removidas")))


def without_tenants(table: DataFrame, deleted: DataFrame, column: str = "empresa_id") -> DataFrame:
    """``table`` without the rows of the tenants in ``deleted``."""
    ids = deleted.select(F.col("empresa_id").alias(column)).distinct()
    return table.join(ids, column, "left_anti")


def hidden_key(spark: SparkSession, key: bytes) -> Column:
    """``key`` as a column whose value shows in no query plan or event log."""
    return spark.createDataFrame([(key,)], "key binary").scalar()


def protect(value: Column, key: Column) -> Column:
    """AES-GCM ciphertext of ``value``; NULL for NULL or empty input."""
    v = value.cast("binary")
    return F.when(v.isNull() | (F.length(v) == 0), F.lit(None).cast("binary")) \
        .otherwise(F.aes_encrypt(v, key, F.lit("GCM")))


def unprotect(value: Column, key: Column) -> Column:
    """Plain bytes of an AES-GCM ciphertext; NULL for NULL, empty or
    undecryptable input."""
    v = value.cast("binary")
    return F.when(v.isNull() | (F.length(v) == 0), F.lit(None).cast("binary")) \
        .otherwise(F.try_aes_decrypt(v, key, F.lit("GCM")))


def protect_columns(df: DataFrame, columns, key: Column) -> DataFrame:
    """Encrypt ``columns`` in place with ``key`` (16, 24 or 32 bytes)."""
    return df.select(*[protect(F.col(c), key).alias(c) if c in columns else F.col(c)
                       for c in df.columns])


def unprotect_columns(df: DataFrame, columns, key: Column) -> DataFrame:
    """Inverse of ``protect_columns``."""
    return df.select(*[unprotect(F.col(c), key).alias(c) if c in columns else F.col(c)
                       for c in df.columns])


def shape_for_export(df: DataFrame, keep=()) -> DataFrame:
    """Shape a report for consumers: decimal measures become doubles with
    NULL as 0, dates become ISO ``yyyy-MM-dd`` text (NULL stays NULL),
    timestamps ISO text in UTC; columns in ``keep`` pass unchanged."""
    cols = []
    for field in df.schema.fields:
        c, kind = F.col(field.name), field.dataType.typeName()
        if field.name in keep:
            cols.append(c)
        elif kind == "decimal":
            cols.append(F.coalesce(c.cast("double"), F.lit(0.0)).alias(field.name))
        elif kind == "date":
            cols.append(F.date_format(c, "yyyy-MM-dd").alias(field.name))
        elif kind == "timestamp":
            cols.append(F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias(field.name))
        else:
            cols.append(c)
    return df.select(*cols)


def export_report(df: DataFrame, path: str, partition_by: tuple[str, ...] = ("empresa_id",)
                  ) -> str:
    """Shape a report for consumers and write it as JSON records per tenant."""
    return export_json(shape_for_export(df, keep=partition_by), path, partition_by)


def export_json(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as JSON records, one object per row, keeping NULL fields
    as ``null``."""
    writer = df.write.mode("errorifexists").option("ignoreNullFields", "false")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)
    return path
