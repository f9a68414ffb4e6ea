"""Product schema and the fixed vocabularies the catalog jobs share."""

from __future__ import annotations

from pyspark.sql.types import (
    FloatType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# The eight product fields, in the positional order of a catalog CSV file.
PRODUCT_COLUMNS = [
    "product_id",
    "product_name",
    "category",
    "discounted_price",
    "actual_price",
    "discount_percentage",
    "rating",
    "rating_count",
]

STRING_COLUMNS = ["product_id", "product_name", "category"]
FLOAT_COLUMNS = ["discounted_price", "actual_price", "discount_percentage", "rating"]
INT_COLUMNS = ["rating_count"]
NUMERIC_COLUMNS = FLOAT_COLUMNS + INT_COLUMNS

PRODUCT_SCHEMA = StructType(
    [StructField(c, StringType(), True) for c in STRING_COLUMNS]
    + [StructField(c, FloatType(), True) for c in FLOAT_COLUMNS]
    + [StructField(c, IntegerType(), True) for c in INT_COLUMNS]
)

# The eight product fields read as raw text, before numbers are parsed.
PRODUCT_TEXT_SCHEMA = StructType([StructField(c, StringType(), True) for c in PRODUCT_COLUMNS])

# Catalog exports carry one more free-text column after the product fields.
EXPORT_COLUMNS = PRODUCT_COLUMNS + ["about_product"]

# Cell texts that the ingest step treats as missing values: the default
# missing-value markers of the pandas CSV reader, compared exactly.
MISSING_VALUE_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Report column names and types.
SUMMARY_SCHEMA_DDL = (
    "category STRING, total_products BIGINT, avg_discounted_price DOUBLE, "
    "avg_rating DOUBLE, total_rating_count BIGINT"
)

# Top-rated thresholds and list length used by the batch reports.
TOP_N = 20
RATING_ABOVE = 4.5
RATING_COUNT_ABOVE = 35000
