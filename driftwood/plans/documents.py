"""JSON and XML documents flattened into tables.

Documents are rows of a table (one document per row), so parsing spreads
over tasks by document; each record inside a document becomes one output
row through a generator, with its position in the document kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from driftwood.functions.arrays import join_array
from driftwood.functions.jsonfields import is_json_object, json_value
from driftwood.functions.text import strip_space
from driftwood.functions.xmlfields import xml_outline

# Fields of one food record as declared to the XML parser. Every value is
# text; attributes carry a leading underscore and element text of an
# element with attributes is ``_VALUE``.
FOOD_RECORD = (
    "name string, mfr string, serving struct<_VALUE: string, _units: string>, "
    "calories struct<_total: string, _fat: string>, `total-fat` string, `saturated-fat` string, "
    "cholesterol string, sodium string, carb string, fiber string, protein string, "
    "vitamins struct<a: string, c: string>, minerals struct<ca: string, fe: string>"
)

# Output column and its path in a food record, in output order; True marks
# element text (stripped, empty becomes NULL), False an attribute (as written).
FOOD_COLUMNS = [
    ("name", "name", True),
    ("manufacturer", "mfr", True),
    ("serving_value", "serving._VALUE", True),
    ("serving_units", "serving._units", False),
    ("calories_total", "calories._total", False),
    ("calories_fat", "calories._fat", False),
    ("total_fat", "`total-fat`", True),
    ("saturated_fat", "`saturated-fat`", True),
    ("cholesterol", "cholesterol", True),
    ("sodium", "sodium", True),
    ("carb", "carb", True),
    ("fiber", "fiber", True),
    ("protein", "protein", True),
    ("vitamin_a", "vitamins.a", True),
    ("vitamin_c", "vitamins.c", True),
    ("calcium", "minerals.ca", True),
    ("iron", "minerals.fe", True),
]


def _element_text(c: Column) -> Column:
    return F.nullif(strip_space(c), F.lit(""))


def flatten_foods(docs: DataFrame, body: str = "body", record: str = "food") -> DataFrame:
    """One row per ``food`` record of each XML document, 17 text columns.

    The document's other blocks (``daily-values``) are not declared and so
    not read. Surrounding spaces are kept while parsing so that attributes
    stay as written; element text is stripped here.
    """
    schema = f"struct<{record}: array<struct<{FOOD_RECORD}>>>"
    parsed = docs.select(
        "doc_id",
        F.from_xml(F.col(body), schema, {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"}).alias("_doc"),
    )
    records = parsed.select("doc_id", F.posexplode(f"_doc.{record}").alias("food_index", "_f"))
    cols = []
    for out, path, is_text in FOOD_COLUMNS:
        c = F.col(f"_f.{path}")
        cols.append((_element_text(c) if is_text else c).alias(out))
    return records.select("doc_id", F.col("food_index").cast("int"), *cols)


def first_records(table: DataFrame, keys: list[str], n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest ``keys`` (a top-n, not a full sort)."""
    return table.orderBy(*keys).limit(n)


# Fields of one pet record as declared to the JSON parser, in document order.
PET_RECORD = (
    "name string, species string, favFoods string, birthYear bigint, photo string, "
    "owner struct<name: string, city: string>"
)


def flatten_columns(df: DataFrame, struct_col: str) -> DataFrame:
    """Fields of ``struct_col`` as columns; nested objects become dotted names, arrays stay whole."""

    def leaves(dtype: StructType, path: list[str]) -> list[list[str]]:
        out: list[list[str]] = []
        for f in dtype.fields:
            if isinstance(f.dataType, StructType):
                out += leaves(f.dataType, path + [f.name])
            else:
                out.append(path + [f.name])
        return out

    st = df.schema[struct_col].dataType
    cols = [F.col(".".join(f"`{p}`" for p in [struct_col, *path])).alias(".".join(path))
            for path in leaves(st, [])]
    return df.select(*[c for c in df.columns if c != struct_col], *cols)


def flatten_pets(docs: DataFrame, body: str = "body", array_field: str = "pets") -> DataFrame:
    """One row per pet record of each JSON document, nested objects as dotted columns.

    ``favFoods`` is joined with ", " when it is a list (NULL elements
    skipped, an empty list giving ""); a missing field or any other value
    gives NULL. The field is declared as text so a scalar in place of the
    list does not void the whole record.
    """
    schema = f"struct<{array_field}: array<struct<{PET_RECORD}>>>"
    parsed = docs.select("doc_id", F.from_json(F.col(body), schema).alias("_doc"))
    records = parsed.select("doc_id", F.posexplode(f"_doc.{array_field}").alias("record_index", "_r"))
    foods = F.from_json(F.col("`favFoods`"), "array<string>")
    flat = flatten_columns(records, "_r")
    return flat.withColumn("favFoods", join_array(foods)).withColumn(
        "record_index", F.col("record_index").cast("int"))


def _logged(docs: DataFrame, source: str, well_formed: Column, records: Column) -> DataFrame:
    """Status and number of records of each document; the body stays with those that are set aside."""
    status = F.when(~well_formed, "malformed").when(records.isNull(), "wrong_shape").otherwise("loaded")
    rows = docs.select(F.lit(source).alias("source"), "doc_id", "file_name", status.alias("status"),
                       F.coalesce(records, F.lit(0)).cast("bigint").alias("records"), "body")
    return rows.withColumn("body", F.when(F.col("status") != "loaded", F.col("body")))


def load_log(pets: DataFrame, foods: DataFrame) -> DataFrame:
    """One row per JSON document of pets and XML document of foods: records found in it, or why it is set aside.

    ``malformed``: the body is not one whole JSON value or XML document, as when it
    is missing, cut off or goes on after its end. ``wrong_shape``: it is not an
    object with a list ``pets``, or its root is not ``nutrition``. Columns: ``source,
    doc_id, file_name, status, records, body``, the last only for documents set aside.
    """
    parsed = pets.withColumn("_value", json_value(F.col("body")))
    listed = F.try_variant_get(F.when(is_json_object(F.col("_value")), F.col("_value")), "$.pets", "array<variant>")
    pet_log = _logged(parsed, "pets", F.col("_value").isNotNull(), F.when(listed.isNotNull(), F.size(F.filter(listed, is_json_object))))
    outlined = foods.withColumn("_outline", xml_outline(F.col("body"), "food"))
    root = F.col("_outline.root")
    food_log = _logged(outlined, "foods", root.isNotNull(), F.when(root == "nutrition", F.col("_outline.records")))
    return pet_log.unionByName(food_log)
