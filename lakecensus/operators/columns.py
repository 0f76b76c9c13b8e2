"""The columns each table had, of which type, and between which log positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecensus.operators.scans import previous_by_key


def schema_columns(table_schema: Column) -> Column:
    """``(name, data_type, nullable)`` of the top-level columns in a schema's JSON text, sorted by name.

    Null unless the text is a JSON object with an array called ``fields``.
    Fields without a text name are left out; of equal names the first counts.
    A type that isn't text is kept as JSON with its keys sorted, so that equal types compare equal.
    """
    fields = F.try_variant_get(F.try_parse_json(table_schema), "$.fields", "array<variant>")

    def part(field: Column, name: str) -> Column:
        return F.try_variant_get(field, f"$.{name}", "variant")

    def text(value: Column) -> Column:
        return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))

    def column(field: Column) -> Column:
        kind, flag = part(field, "type"), part(field, "nullable")
        other = F.when(~F.schema_of_variant(kind).isin("STRING", "VOID"), F.to_json(kind))
        return F.struct(
            text(part(field, "name")).alias("name"),
            F.coalesce(text(kind), other).alias("data_type"),
            F.when(F.schema_of_variant(flag) == "BOOLEAN", F.try_variant_get(flag, "$", "boolean")).alias("nullable"),
        )

    named = F.filter(F.transform(fields, column), lambda c: c["name"].isNotNull())
    placed = F.array_sort(F.transform(named, lambda c, i: F.struct(c["name"].alias("name"), i.alias("place"), c.alias("column"))))
    first = F.filter(placed, lambda c, i: (i == 0) | (F.get(placed["name"], i - 1) != c["name"]))
    return F.transform(first, lambda c: c["column"])


def column_history(versions: DataFrame, boundaries: list[int] | None = None) -> DataFrame:
    """One row per table, column and unbroken run of versions in which the column stayed the same.

    Input: ``(table_id, seq, op, table_schema)`` of every change of a table. A
    delete ends all columns; a version without a readable schema is passed over.
    Each version is compared with the one before it, and only what differs
    goes on, so tables that change often but keep their columns cost little.

    With ``boundaries`` (seq quantiles) a table with very many versions is compared in chunks.
    """
    columns = F.when(F.col("op") == "delete", F.array().cast("array<struct<name:string,data_type:string,nullable:boolean>>"))
    read = versions.select("table_id", "seq", columns.otherwise(schema_columns(F.col("table_schema"))).alias("columns")).where("columns is not null")
    compared = previous_by_key(read, ["table_id"], boundaries or [], ["columns"])
    before = F.coalesce("prev_columns", F.array().cast(read.schema["columns"].dataType))
    begun = F.array_except("columns", before)
    names = F.transform("columns", lambda c: c["name"])
    gone = F.filter(before, lambda c: ~F.array_contains(names, c["name"]))
    event = lambda c, lasts: F.struct(c.alias("c"), F.lit(lasts).alias("begins"))
    events = F.concat(F.transform(begun, lambda c: event(c, True)), F.transform(gone, lambda c: event(c, False)))
    changed = compared.select("table_id", "seq", F.explode(events).alias("e")).select("table_id", "seq", "e.c.*", "e.begins")
    following = F.lead("seq").over(Window.partitionBy("table_id", "name").orderBy("seq"))
    return changed.withColumn("to_seq", following).where("begins").select(
        "table_id", F.col("name").alias("column_name"), F.col("seq").alias("from_seq"), "to_seq", "data_type", "nullable"
    )
