"""Reference SQL (DuckDB dialect) for the listings queries.

Each constant states what the query of the same name in
:mod:`shelfstat.plans.listings` returns, over a view named ``listings``.  The
tests run both and compare.  Rounding goes through the mean's decimal text,
because Spark rounds the shortest decimal form of a double half up.
"""

_PRESENT = """
      product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL
  AND discounted_price IS NOT NULL AND actual_price IS NOT NULL
  AND discount_percentage IS NOT NULL AND rating IS NOT NULL AND rating_count IS NOT NULL
  AND NOT isnan(discounted_price) AND NOT isnan(actual_price)
  AND NOT isnan(discount_percentage) AND NOT isnan(rating)
"""

_POSITIVE = "(discounted_price > 0 OR isnan(discounted_price)) AND (rating > 0 OR isnan(rating))"

_COLUMNS = (
    "product_id, product_name, category, discounted_price, actual_price, "
    "discount_percentage, rating, rating_count"
)

CLEANED_LISTINGS = f"""
SELECT {_COLUMNS} FROM listings
WHERE category IS NOT NULL AND {_POSITIVE} AND {_PRESENT}
"""


def _rounded_mean(c: str) -> str:
    m = f"avg({c})"
    return (
        f"CASE WHEN isinf({m}) OR isnan({m}) THEN {m} ELSE "
        f"CAST(round(CAST(CAST({m} AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) END"
    )


CATEGORY_DRILLDOWN = f"""
WITH levels AS (
  SELECT *, string_split(category, '|') AS names, unnest(range(1, len(string_split(category, '|')) + 1)) AS level
  FROM ({CLEANED_LISTINGS}) AS cleaned
)
SELECT array_to_string(names[1:level], '|') AS path, CAST(level AS INT) AS level,
  count(product_id) AS total_products,
  {_rounded_mean('discounted_price')} AS avg_discounted_price,
  {_rounded_mean('rating')} AS avg_rating,
  CAST(sum(rating_count) AS BIGINT) AS total_rating_count
FROM levels
GROUP BY ALL
"""


def summary_sql(source: str, keys: str = "category") -> str:
    """Category summary of the rows of ``source`` grouped by ``keys``."""
    return f"""
SELECT {keys},
  count(product_id) AS total_products,
  {_rounded_mean('discounted_price')} AS avg_discounted_price,
  {_rounded_mean('rating')} AS avg_rating,
  CAST(sum(rating_count) AS BIGINT) AS total_rating_count
FROM ({source}) AS cleaned
GROUP BY {keys}
ORDER BY total_products DESC, {keys}
"""


CATEGORY_SUMMARY = summary_sql(CLEANED_LISTINGS)

TOP_RATED_CANDIDATES = f"""
SELECT * FROM ({CLEANED_LISTINGS}) AS cleaned
WHERE rating > CAST(4.5 AS FLOAT) AND rating_count > 35000
"""

TOP_RATED_PRODUCTS = f"""
{TOP_RATED_CANDIDATES}
ORDER BY rating_count DESC, product_id, product_name, category, discounted_price,
         actual_price, discount_percentage, rating
LIMIT 20
"""

CLEANING_STEP_COUNTS = f"""
SELECT 'input' AS step, count(*) AS rows FROM listings
UNION ALL SELECT 'category_present', count(*) FROM listings WHERE category IS NOT NULL
UNION ALL SELECT 'positive_values', count(*) FROM listings
  WHERE category IS NOT NULL AND {_POSITIVE}
UNION ALL SELECT 'complete_rows', count(*) FROM listings
  WHERE category IS NOT NULL AND {_POSITIVE} AND {_PRESENT}
"""

CLEANING_REJECTS = f"""
SELECT * FROM (
  SELECT {_COLUMNS},
    CASE WHEN category IS NULL THEN 'category_missing'
         WHEN NOT coalesce({_POSITIVE}, false) THEN 'not_positive'
         WHEN NOT ({_PRESENT}) THEN 'incomplete' END AS rule
  FROM listings
) AS tagged WHERE rule IS NOT NULL
"""

DUPLICATE_PRODUCT_IDS = f"""
SELECT product_id, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_versions
FROM (SELECT {_COLUMNS}, count(*) AS copies FROM listings
      WHERE product_id IS NOT NULL GROUP BY ALL) AS versions
GROUP BY product_id
HAVING sum(copies) > 1
"""

RATING_RANGE_VIOLATIONS = f"""
SELECT {_COLUMNS} FROM listings
WHERE rating IS NOT NULL AND (isnan(rating) OR rating < 0 OR rating > 5)
"""

# The partitioned round trip turns an empty category into null.
LISTINGS_BY_CATEGORY = f"""
SELECT product_id, product_name, NULLIF(category, '') AS category, discounted_price,
       actual_price, discount_percentage, rating, rating_count
FROM ({CLEANED_LISTINGS}) AS cleaned
"""

HOT_CATEGORY_ROWS = f"""
SELECT * FROM ({CLEANED_LISTINGS}) AS cleaned
WHERE category = 'Electronics|Cables&Adapters|USBCables'
"""

CATEGORY_SPELLING_VARIANTS = f"""
SELECT category_key, list_sort(list(category)) AS spellings, CAST(sum(n) AS BIGINT) AS rows
FROM (SELECT category, count(*) AS n,
             lower(trim(regexp_replace(category, '\\s*\\|\\s*', '|', 'g'))) AS category_key
      FROM ({CLEANED_LISTINGS}) AS cleaned GROUP BY category) AS spellings
GROUP BY category_key
HAVING count(*) > 1
"""

PRICE_INCONSISTENCIES = f"""
SELECT * FROM (
  SELECT {_COLUMNS},
    CASE WHEN discounted_price > actual_price THEN 'price_above_original'
         WHEN discount_percentage < 0 OR discount_percentage > 100 THEN 'discount_out_of_range' END AS issue
  FROM ({CLEANED_LISTINGS}) AS cleaned
) AS tagged WHERE issue IS NOT NULL
"""
