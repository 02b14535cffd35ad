"""Schema definitions for input tables and job outputs."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()


def _schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


BRANDED_FOOD = _schema(
    fdc_id=_LONG,
    brand_owner=_TEXT,
    brand_name=_TEXT,
    subbrand_name=_TEXT,
    gtin_upc=_TEXT,
    ingredients=_TEXT,
    not_a_significant_source_of=_TEXT,
    serving_size=_DOUBLE,
    serving_size_unit=_TEXT,
    household_serving_fulltext=_TEXT,
    branded_food_category=_TEXT,
    data_source=_TEXT,
    package_weight=_TEXT,
    modified_date=_TEXT,
    available_date=_TEXT,
    market_country=_TEXT,
    discontinued_date=_TEXT,
    preparation_state_code=_TEXT,
    trade_channel=_TEXT,
    short_description=_TEXT,
)

FOOD = _schema(
    fdc_id=_LONG,
    data_type=_TEXT,
    description=_TEXT,
    food_category_id=_LONG,
    publication_date=_TEXT,
    microbe_data=_TEXT,
)

FOOD_NUTRIENT = _schema(
    id=_LONG,
    fdc_id=_LONG,
    nutrient_id=_LONG,
    amount=_DOUBLE,
    data_points=_INT,
    derivation_id=_LONG,
    min=_DOUBLE,
    max=_DOUBLE,
    median=_DOUBLE,
    footnote=_TEXT,
    min_year_acquired=_INT,
)

NUTRIENT = _schema(
    id=_LONG, name=_TEXT, unit_name=_TEXT, nutrient_nbr=_DOUBLE, display_rank=_INT
)

MEASURE_UNIT = _schema(id=_LONG, name=_TEXT)

CATEGORY_MAP = _schema(categories=_TEXT, category_groups_num=_INT, list_position=_LONG)

RELEASE_FILES = _schema(file_id=_LONG, table_name=_TEXT, content=_TEXT)

NUTRIENT_REVISIONS = _schema(
    revision_id=_LONG,
    id=_LONG,
    fdc_id=_LONG,
    nutrient_id=_LONG,
    amount=_DOUBLE,
    withdrawn=BooleanType(),
    revised_at=TimestampType(),
    received_at=TimestampType(),
)

# The five tables that make up a release. The first column of each is its primary key.
RELEASE_TABLES = {
    "branded_food": BRANDED_FOOD,
    "food": FOOD,
    "food_nutrient": FOOD_NUTRIENT,
    "nutrient": NUTRIENT,
    "measure_unit": MEASURE_UNIT,
}

INPUT_TABLES = {
    **RELEASE_TABLES,
    "category_map": CATEGORY_MAP,
    "release_files": RELEASE_FILES,
    "nutrient_revisions": NUTRIENT_REVISIONS,
}

CATALOGUE_COLUMNS = (
    "fdc_id",
    "brand_owner",
    "brand_name",
    "subbrand_name",
    "description",
    "gtin_upc",
    "ingredients",
    "not_a_significant_source_of",
    "serving_size",
    "serving_size_unit",
    "household_serving_fulltext",
    "data_source",
    "package_weight",
    "publication_date",
    "modified_date",
    "available_date",
    "market_country",
    "discontinued_date",
    "preparation_state_code",
    "trade_channel",
    "short_description",
    "branded_food_category",
    "category_groups_num",
    "category_groups",
    "calories",
    "calories_category",
    "protein",
    "carbohydrates",
    "fats",
    "sugars",
    "fiber",
)

MODEL_TABLE = _schema(
    publication_date=_TEXT,
    modified_date=_TEXT,
    available_date=_TEXT,
    market_country=_TEXT,
    discontinued_date=_TEXT,
    category_groups_num=_INT,
    category_groups=_TEXT,
    calories=_DOUBLE,
    calories_category=_TEXT,
    protein=_DOUBLE,
    carbohydrates=_DOUBLE,
    fats=_DOUBLE,
    sugars=_DOUBLE,
    fiber=_DOUBLE,
)
